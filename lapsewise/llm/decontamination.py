"""Removal of benchmark passages from training documents.

All benchmark items, as sequences of normalised words, form one generalised suffix automaton.
A document's words are streamed through it; the automaton always knows the longest passage that
ends at the current word and occurs in an item. Words inside a passage of at least ``window``
words are hit. An item shorter than the window counts when it occurs as a whole.

Most words never reach the automaton: a passage needs every pair of neighbouring words to occur
in an item, and that is checked for a whole document at once.

Defined results: a null or empty text has no words, no hits and is never contaminated; null and
empty items match nothing; repeated item keys count once. Texts are read whole. Items are the
one thing that every task holds, so their total size is checked against ``max_item_words``.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.llm.storage import documents_of

ROWS_AT_ONCE = 1024
PAIR_BITS = 22
# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Words with ASCII letters lower-cased, as UTF-8."""
    return (text or "").encode().translate(_NORMAL).split()


class PassageAutomaton:
    """Generalised suffix automaton over the words of all items."""

    def __init__(self, items: list[list[bytes]], window: int):
        self.window = window
        self.words: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = [[self.words.setdefault(w, len(self.words)) for w in item] for item in items]
        self.pairs = np.zeros(1 << PAIR_BITS, dtype=bool)
        for item in coded:
            last = 0
            for word in item:
                last = self._extend(last, word)
            if len(item) > 1:
                self.pairs[self._pair(np.array(item[:-1]), np.array(item[1:]))] = True
        self.shortest = min([window, *(len(item) for item in coded if item)])
        self._note_windows(coded)

    @staticmethod
    def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a.astype(np.int64) * 1_000_003 + b) & ((1 << PAIR_BITS) - 1)

    def _add(self, length: int, link: int, following: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        return len(self.length) - 1

    def _extend(self, last: int, word: int) -> int:
        """The state of ``last``'s passage followed by ``word``."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        state = -1 if known is not None else self._add(self.length[last] + 1, 0, {})
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = state
            at = self.link[at]
        if at < 0:
            return state
        target = self.next[at][word]
        if self.length[target] != self.length[at] + 1:
            copy = self._add(self.length[at] + 1, self.link[target], dict(self.next[target]))
            self.link[target] = copy
            while at >= 0 and self.next[at].get(word) == target:
                self.next[at][word] = copy
                at = self.link[at]
            target = copy
        if state < 0:
            return target
        self.link[state] = target
        return state

    def _note_windows(self, coded: list[list[int]]) -> None:
        """Which items hold the window of each state; windows are (length, items) by state."""
        found: dict[int, dict[int, set[int]]] = defaultdict(lambda: defaultdict(set))
        for k, item in enumerate(coded):
            size, state = min(self.window, len(item)), 0
            for i, word in enumerate(item):
                state = self.next[state][word]
                while self.length[self.link[state]] >= size if state else False:
                    state = self.link[state]
                if i + 1 >= size:
                    found[state][size].add(k)
        self.windows = [tuple(found[s].items()) if s in found else () for s in range(len(self.length))]
        self.noted = [0] * len(self.length)  # nearest state with windows, itself included
        for s in sorted(range(1, len(self.length)), key=self.length.__getitem__):
            self.noted[s] = s if self.windows[s] else self.noted[self.link[s]]

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Ranges of hit words, end exclusive and in order, and the items found."""
        ids = np.fromiter(map(self.words.get, words, repeat(-1)), np.int32, len(words))
        inside = np.zeros(len(ids) + 1, dtype=np.int8)
        if len(ids) > 1:
            inside[1:-1] = (ids[1:] >= 0) & (ids[:-1] >= 0) & self.pairs[self._pair(ids[:-1], ids[1:])]
        edges = np.flatnonzero(inside == 0)  # runs of linked words lie between these
        ranges: list[tuple[int, int]] = []
        items: set[int] = set()
        for k in np.flatnonzero(np.diff(edges) >= self.shortest).tolist():
            self._stream(ids, int(edges[k]), int(edges[k + 1]), ranges, items)
        return ranges, items

    def _stream(self, ids: np.ndarray, start: int, end: int, ranges: list, items: set) -> None:
        state = matched = 0
        for i, word in enumerate(ids[start:end].tolist(), start):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word not in self.next[state]:
                continue
            state, matched = self.next[state][word], matched + 1
            longest, at = 0, self.noted[state]
            while at:
                for size, holders in self.windows[at]:
                    if size <= matched:
                        longest = max(longest, size)
                        items |= holders
                at = self.noted[self.link[at]]
            if longest:
                first = i + 1 - longest
                while ranges and ranges[-1][1] >= first:
                    first = min(first, ranges.pop()[0])
                ranges.append((first, i + 1))


def find_passages(docs: DataFrame, items: DataFrame, window: int = 13, id_column: str = "doc_id",
                  text_column: str = "text", item_id_column: str = "item_id", item_text_column: str = "text",
                  max_item_words: int = 20_000_000) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, item_ids and spans.

    ``spans`` are the hit passages as character positions, end exclusive.
    """
    texts = items.select(F.col(item_id_column).cast("string").alias("item_id"),
                         F.col(item_text_column).cast("string").alias("text"))
    size = texts.select(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > 8 * max_item_words:
        raise ValueError(f"{size} bytes of benchmark items are more than every task can hold")
    rows = texts.collect()
    names = [r["item_id"] for r in rows]
    held = docs.sparkSession.sparkContext.broadcast(
        PassageAutomaton([words_of(r["text"]) for r in rows], window))
    source = documents_of(docs, id_column, text_column)
    key = source.schema["doc_id"].dataType.simpleString()
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = held.value
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                n_words, n_hit, found, spans = [], [], [], []
                for text in batch.column(1).to_pylist():
                    words = words_of(text)
                    ranges, hit_items = automaton.hits(words)
                    places = [m.span() for m in WORD.finditer(text)] if ranges else []
                    n_words.append(len(words))
                    n_hit.append(sum(b - a for a, b in ranges))
                    found.append(sorted({names[k] for k in hit_items if names[k] is not None}))
                    spans.append([{"start": places[a][0], "end": places[b - 1][1]} for a, b in ranges])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()),
                     pa.array(found, pa.list_(pa.string())), pa.array(spans, pa.list_(span))],
                    names=["doc_id", "n_words", "n_hit", "item_ids", "spans"])

    return source.mapInArrow(scan, f"doc_id {key}, n_words bigint, n_hit bigint, item_ids array<string>, "
                                   "spans array<struct<start: int, end: int>>")


def is_contaminated(coverage: float = 0.05):
    """Whether hit words make up at least ``coverage`` of a document."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") >= F.lit(coverage) * F.col("n_words"))
