"""Packing, fill-in-middle and repeated passages against plain Python versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from lapsewise.llm import fill_in_middle, jobs, packing, piece_tokenizer, word_runs

SCHEMA = "doc_id bigint, text string, start int, runs string, cut int, length string"


def frame(spark, rows):
    """Documents with extra columns whose names the operators also use inside."""
    return spark.createDataFrame([(i, t, 1, "x", 2, "y") for i, t in rows], SCHEMA)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def odd_rows():
    draw = random.Random(11)
    texts = ["".join(draw.choice(["a", "be", "é", "𝔘", " ", "  ", "\n", "\x1c", "\xa0"]) for _ in range(draw.randint(1, 400)))
             for _ in range(60)]
    texts += ["Ünder the sea. " * k for k in (1, 30, 700)] + [" ".join(draw.choices("abcdefghij", k=9000))]
    return [*enumerate(texts), (200, None), (201, ""), (202, " \t "), (203, "one"), (204, "a <P> b"), (205, "x<|endoftext|>y"),
            (206, "nul \0 and a\0b"), (None, "no key"), (3, texts[3]), (3, "another"), (207, "w" * 5000)]


@pytest.mark.parametrize("name, byte_level", [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_pieces_have_the_tokens_of_whole_texts(odd_rows, name, byte_level):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        vocabulary = file.read()
    whole = Tokenizer.from_str(vocabulary)
    whole.encode_special_tokens = byte_level
    pieces = piece_tokenizer.PieceTokenizer(vocabulary, byte_level, special_as_text=byte_level)
    texts = [text or "" for _, text in odd_rows] + ["a  b", " \n c", "it's 'S é"]
    for _ in range(2):  # the second time from memory
        got = [np.frombuffer(ids, "<u4").tolist() for ids in pieces.encode(texts)]
        assert got == [e.ids for e in whole.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("sequences_a_task", [40, 1024])
def test_packing(spark, odd_rows, sequences_a_task):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd_rows = list(dict.fromkeys(odd_rows))
    rows = packing.pack_documents(frame(spark, odd_rows).repartition(5), path, end_token=1, capacity=256,
                                  sequences_a_task=sequences_a_task).collect()
    tokenizer = Tokenizer.from_file(path)
    want = sorted((str(i), tuple(tokenizer.encode(t or "", add_special_tokens=False).ids) + (1,)) for i, t in odd_rows)
    # Each document is whole: its pieces follow one another. Repeated keys are told apart by their length.
    documents, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        assert row["length"] * 4 == len(row["token_ids"]) > 0
        documents[row["doc_id"], row["doc_tokens"]].append(row)
        sequences[row["sequence_id"]].append(row)
    got = []
    for (doc_id, doc_tokens), pieces in documents.items():
        pieces.sort(key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(r["token_ids"] for r in pieces), "<u4").tolist()
        assert len(ids) == doc_tokens and [r["start"] for r in pieces] == list(
            np.cumsum([0] + [r["length"] for r in pieces])[:-1])
        got.append((str(doc_id), tuple(ids)))
    assert sorted(got) == want
    total = padded = 0
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r["offset"])
        ends = np.cumsum([r["length"] for r in pieces])
        assert [r["offset"] for r in pieces] == [0, *ends[:-1]] and ends[-1] <= 256
        total += ends[-1]
        padded += 0 if ends[-1] & (ends[-1] - 1) == 0 else 256 - ends[-1]
    assert padded < 0.03 * total


def test_piece_lengths_fill_their_places():
    for tokens in range(1, 5000):
        lengths = packing.piece_lengths(tokens)
        assert sum(lengths) == tokens and len(lengths) <= tokens // 2048 + 5
        assert all(2048 // (2048 // n) - n <= packing.SLACK for n in lengths)


def test_packing_of_repeated_rows_and_of_none(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    twice = packing.pack_documents(frame(spark, [(1, "same text")] * 2), path, end_token=1).collect()
    assert sum(r["length"] for r in twice) == 2 * twice[0]["doc_tokens"] == 6
    assert packing.pack_documents(frame(spark, []), path, end_token=1).count() == 0


def rearranged(doc_id, text: str) -> tuple:
    tokens = re.findall("[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = sha(f"42:{'' if doc_id is None else doc_id}")
    h = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return doc_id, len(tokens), "plain", None, None, text
    a, b = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (tokens[:a], tokens[a:b], tokens[b:]))
    form = "spm" if h[3] % 100 < 80 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, len(tokens), form, len(prefix), len(middle), output


def test_fill_in_middle(spark, odd_rows):
    rows = odd_rows + [(1000 + k, t) for k, (_, t) in enumerate(odd_rows)]
    found = fill_in_middle.rearrange(frame(spark, rows))
    got = found.select("*", fill_in_middle.restored(found["output"], found["form"]).alias("again")).collect()
    assert sorted(map(str, (tuple(r)[:-1] for r in got))) == sorted(str(rearranged(i, t or "")) for i, t in rows)
    assert {"plain", "spm", "psm"} == {r["form"] for r in got}
    assert sorted((str(r["doc_id"]), r["again"]) for r in got) == sorted((str(i), t or "") for i, t in rows)
    assert fill_in_middle.rearrange(frame(spark, [])).count() == 0


def test_skip_list_reaches_every_token():
    text = "".join(f"é{k} " for k in range(5000))
    tokens = fill_in_middle.TokenSkipList(np.frombuffer(text.encode(), dtype=np.uint8))
    ends = [0, *(m.end() for m in re.finditer(r"\s*\S+|\s+", text))]
    assert len(tokens.lanes) == 4 and tokens.size == len(ends) - 1
    assert [tokens.code_points_before(rank) for rank in range(len(ends))] == ends


def plain_runs(words: list, shortest: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, trying every period."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        place = 0
        while place + period < len(words):
            start = place
            while place + period < len(words) and words[place] == words[place + period]:
                place += 1
            if place - start + period >= max(shortest, 2 * period):
                found.setdefault((start, place - start + period), period)
            place += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_every_run_of_short_words_is_found():
    draw = random.Random(3)
    texts = [[draw.randrange(letters) for _ in range(draw.randint(0, 40))] for letters in (1, 2, 2, 2, 3) for _ in range(1500)]
    joined = [code for k, words in enumerate(texts) for code in (*words, -1 - k)]
    start, length, period = word_runs.BasicFactors(np.array(joined)).runs(shortest=2)
    want, begin = [], 0
    for words in texts:
        want += [(begin + s, n, p) for s, n, p in plain_runs(words, 2)]
        begin += len(words) + 1
    assert list(zip(start.tolist(), length.tolist(), period.tolist())) == want


def test_repeated_passages(spark, odd_rows):
    draw = random.Random(4)
    rows = [(doc_id, text) for doc_id, text in odd_rows if len(text or "") < 10_000]
    for k in range(300, 340):
        words = draw.choices("abcdefgh", k=draw.randint(1, 9))
        rows.append((k, "\n ".join([*draw.choices("abc", k=5), *words * draw.randint(2, 9), *draw.choices("abc", k=5)])))
    rows.append((340, "long ago " * 40_000))
    want = []
    for doc_id, text in rows:
        words = re.findall("[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words, 12) if len(words) < 10_000 else [(0, len(words), 2)]
        longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        want.append((doc_id, len(runs), *longest, 1000 * longest[1] // longest[2] if runs else None,
                     sha("".join(f"{s},{n},{p}\n" for s, n, p in runs)),
                     sha(" ".join(w for i, w in enumerate(words) if i not in dropped))))
    got = jobs.repeated_passages(frame(spark, rows))
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))
    assert jobs.repeated_passages(frame(spark, [])).count() == 0


def test_registered_columns(spark, data_root):
    """The jobs' own columns over a small table, from what their operators return."""
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").collect()}
    for row in jobs.middle_first_texts(spark, f"{data_root}/odd").collect():
        assert row["restored_sha256"] == sha(texts[row["doc_id"]])
        assert row["output_sha256"] == sha(rearranged(row["doc_id"], texts[row["doc_id"]])[-1])
