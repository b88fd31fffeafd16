"""Byte-pair encoding with word ends, and its decoding.

The vocabulary file is a ``tokenizers`` JSON of the lower-casing kind: white space only parts
words, every word is merged on its own and its last symbol carries an end-of-word mark. A word is
held as contiguous arrays: its parts between boundaries and the merge rank at each boundary. The
lowest rank is found by a scan, its boundary deleted and the two neighbouring ranks renewed. Each
step does this for all new words of a batch at once, one word per row of a matrix. Words beyond
:data:`SHORT` symbols, where repeated scans would be slow, take their lowest rank from a heap
instead; both ways make the same merges.

Defined results: a null text is encoded as an empty one, which has no tokens and decodes to the
empty text. Texts are encoded whole at any length, row by row, so repeated rows and keys, extra
columns and empty tables need no special care.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from lapsewise.llm.storage import documents_of

SHORT = 64
CACHED_WORDS = 300_000
ROWS_AT_ONCE = 512
NO_MERGE = np.int32(1 << 30)
# The characters with the Unicode property White_Space, but for the space itself.
WHITE_SPACE = [chr(c) for c in (*range(0x09, 0x0E), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                                0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


class WordBpe:
    """Encoder and decoder of one vocabulary file's content."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model, mark = spec["model"], spec["model"]["end_of_word_suffix"]
        ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in [*ids.items(), *self.special.items()]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.word_pattern = regex.compile(split["pattern"]["Regex"])
        self.byte_ids = np.array([ids[c] for c in _byte_symbols()], dtype=np.int64)
        self.last_byte_ids = np.array([ids[c + mark] for c in _byte_symbols()], dtype=np.int64)
        # Pairs of parts that merge, as sorted numbers, with the merge's rank; by rank the new part.
        self.base = max(ids.values()) + 2
        pairs = np.array([ids[a] * self.base + ids[b] for a, b in model["merges"]], dtype=np.int64)
        self.ranks = np.argsort(pairs).astype(np.int32)
        self.pairs = pairs[self.ranks]
        self.merged = np.array([ids[a + b.removeprefix(model["continuing_subword_prefix"] or "")]
                                for a, b in model["merges"]], dtype=np.int64)
        self.rank_by_pair = dict(zip(self.pairs.tolist(), self.ranks.tolist()))
        self.cache: dict[str, bytes] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge ranks of pairs of parts; a missing part is -1 and merges with nothing."""
        pair = left * self.base + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.ranks[at], NO_MERGE)

    def _parts(self, word: bytes) -> np.ndarray:
        parts = self.byte_ids[np.frombuffer(word, dtype=np.uint8)]
        parts[-1] = self.last_byte_ids[word[-1]]
        return parts

    def merge_short(self, words: list[bytes]) -> list[bytes]:
        """Token ids of words of similar length, merged side by side."""
        found: list[bytes] = [b""] * len(words)
        parts = np.full((len(words), max(map(len, words)) + 1), -1, dtype=np.int64)
        for row, word in zip(parts, words):
            row[:len(word)] = self._parts(word)
        ranks = self._rank(parts[:, :-1], parts[:, 1:])
        rows = np.arange(len(words))
        while len(rows):
            at = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(rows)), at]
            if (done := lowest == NO_MERGE).any():
                for k, row in zip(rows[done].tolist(), parts[done].astype("<u4")):
                    found[k] = row[:np.argmax(row == 0xFFFFFFFF)].tobytes()
                rows, parts, ranks, at, lowest = (x[~done] for x in (rows, parts, ranks, at, lowest))
            if not len(rows):
                break
            line, columns = np.arange(len(rows)), np.arange(ranks.shape[1] - 1)
            parts[line, at] = self.merged[lowest]
            kept = columns + (columns >= at[:, None])  # without the boundary that was merged away
            ranks = np.take_along_axis(ranks, kept, axis=1)
            parts = np.concatenate([parts[:, :1], np.take_along_axis(parts[:, 1:], kept, axis=1)], axis=1)
            inner = at < ranks.shape[1]
            ranks[line[inner], at[inner]] = self._rank(parts[line[inner], at[inner]], parts[line[inner], at[inner] + 1])
            inner = at > 0
            ranks[line[inner], at[inner] - 1] = self._rank(parts[line[inner], at[inner] - 1], parts[line[inner], at[inner]])
        return found

    def merge_long(self, word: bytes) -> bytes:
        """Token ids of one word, merged with a heap of ranks."""
        parts = self._parts(word).tolist()
        rank_of = self.rank_by_pair
        size = len(parts)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(left: int) -> None:
            if left >= 0 and after[left] < size:
                right = after[left]
                rank = rank_of.get(parts[left] * self.base + parts[right])
                if rank is not None:
                    heapq.heappush(heap, (rank, left, parts[left], parts[right]))

        for left in range(size - 1):
            offer(left)
        while heap:
            rank, left, a, b = heapq.heappop(heap)
            right = after[left]
            if parts[left] != a or right >= size or parts[right] != b:
                continue  # one of the two parts has changed since
            parts[left], parts[right] = int(self.merged[rank]), -1
            after[left] = after[right]
            if after[left] < size:
                before[after[left]] = left
            offer(left)
            offer(before[left])
        return np.array([p for p in parts if p >= 0], dtype="<u4").tobytes()

    def _learn(self, words: set[str]) -> None:
        """Encode words and keep them for later."""
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for word in words:
            coded = word.encode()
            by_width.setdefault((len(coded) + 3) // 4, []).append((word, coded))
        for width, group in by_width.items():
            coded = [c for _, c in group]
            merged = map(self.merge_long, coded) if width * 4 > SHORT else self.merge_short(coded)
            self.cache.update(zip((w for w, _ in group), merged))

    def _normal(self, text: str) -> str:
        text = unicodedata.normalize("NFC", text)
        for c in WHITE_SPACE:
            text = text.replace(c, " ")
        return text.replace("Σ", "σ").lower()  # sigma is lowered alike at word ends

    def encode(self, texts: list[str]) -> list[bytes]:
        """For each text its token ids as little-endian 32-bit integers."""
        split = [[part if k % 2 else self.word_pattern.findall(self._normal(part))
                  for k, part in enumerate(self.special_pattern.split(text))] for text in texts]
        everything = {word for parts in split for part in parts[::2] for word in part}
        if len(self.cache) > CACHED_WORDS:
            self.cache.clear()
        self._learn(everything - self.cache.keys())
        get = self.cache.__getitem__
        return [b"".join([self.special[part].to_bytes(4, "little") if isinstance(part, str)
                          else b"".join(map(get, part)) for part in parts]) for parts in split]

    def decode(self, ids: bytes) -> str:
        """Tokens joined by spaces, as the vocabulary's own decoder writes them."""
        return " ".join([self.tokens[i] for i in np.frombuffer(ids, dtype="<u4").tolist()])


def encode_documents(docs: DataFrame, vocabulary_path: str, id_column: str = "doc_id",
                     text_column: str = "text", decode: bool = True) -> DataFrame:
    """One row per document: doc_id, token_ids (binary, little-endian 32-bit) and decoded, null without ``decode``.

    The vocabulary, a file of fixed size, is read once and sent to the executors.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = documents_of(docs, id_column, text_column)
    key = rows.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = WordBpe(vocabulary.value)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                encoded = bpe.encode([t or "" for t in batch.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(encoded, pa.binary()),
                     pa.array([bpe.decode(ids) if decode else None for ids in encoded], pa.string())],
                    names=["doc_id", "token_ids", "decoded"])

    return rows.mapInArrow(encode, f"doc_id {key}, token_ids binary, decoded string")
