"""Passages that repeat themselves back to back: all maximal runs over the words of a text.

A run is a stretch of words with a smallest period ``q`` (words ``q`` apart are equal) that is at
least ``2 q`` long and that neither neighbouring word extends. Runs are found with a dictionary of
basic factors: every stretch of 1, 2, 4, ... words gets a number that equal stretches share. The
later occurrences of a stretch of ``L`` words within ``2 L`` words form a few arithmetic
progressions. A period between ``L`` and ``2 L`` leads from a stretch either to the first member of
a progression, or from the last member of one to the last member of another, so these few distances
propose every period. Proposals are extended with the same numbers and listed once.

Many texts are handled side by side, parted by numbers that occur once. Stretches that occur once
are dropped, so ordinary prose needs few levels.

Defined results: null, empty and blank texts have no words and no runs, and collapse to the empty
text. Rows are independent, so repeated rows and keys, null keys, extra columns and empty tables
need no special care. Texts are read whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lapsewise.llm.storage import documents_of

SHORTEST = 12
WORDS_AT_ONCE = 200_000


class BasicFactors:
    """Numbers of all repeated stretches of 1, 2, 4, ... words; -1 where a stretch occurs once."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.names: list[np.ndarray] = []
        proposed = []
        places, keys = np.arange(len(words)), words
        while len(places):
            size = 1 << len(self.names)
            order = np.argsort(keys, kind="stable")
            places, keys = places[order], keys[order]
            same = np.zeros(len(keys) + 1, dtype=bool)
            same[1:-1] = keys[1:] == keys[:-1]
            repeated = same[1:] | same[:-1]
            places, first = places[repeated], ~same[:-1][repeated]
            groups = np.cumsum(first) - 1
            name = np.full(len(words), -1, dtype=np.int32)
            name[places] = groups
            self.names.append(name)
            if not len(places):
                break
            proposed += self._propose(places, groups, size)
            places = np.sort(places)
            places = places[places + size < len(words)]
            follow = name[places + size]
            places, follow = places[follow >= 0], follow[follow >= 0]
            keys = name[places].astype(np.int64) * len(words) + follow
        self.proposed = np.unique(np.concatenate(proposed)) if proposed else np.zeros(0, np.int64)

    def _propose(self, places: np.ndarray, groups: np.ndarray, size: int) -> list[np.ndarray]:
        """Pairs of place and period from ``size`` to ``2 size - 1``, each as one number."""
        tight = (groups[1:] == groups[:-1]) & (2 * (places[1:] - places[:-1]) <= size)
        heads = np.flatnonzero(np.concatenate([[True], ~tight]))
        tails = np.concatenate([heads[1:], [len(places)]]) - 1
        progression = np.repeat(np.arange(len(heads)), tails - heads + 1)
        long = tails > heads
        found = []
        for later in (1, 2, 3):  # progressions are over size / 2 apart
            inside = np.arange(np.searchsorted(progression, len(heads) - later))
            target = heads[progression[inside] + later]
            period = places[target] - places[inside]
            fits = (groups[target] == groups[inside]) & (period >= size) & (period < 2 * size)
            start, period = places[inside[fits]], period[fits]
            # The run starts here, so the word before must break the period.
            begins = (start == 0) | (self.words[start - 1] != self.words[start - 1 + period])
            found.append(start[begins] * len(self.words) + period[begins])
            own = np.flatnonzero(long[:-later] | long[later:])
            start, period = places[tails[own]], places[tails[own + later]] - places[tails[own]]
            fits = (groups[tails[own]] == groups[tails[own + later]]) & (period >= size) & (period < 2 * size)
            found.append(start[fits] * len(self.words) + period[fits])
        return found

    def runs(self, shortest: int = SHORTEST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and smallest period of every run, by start and then period."""
        place, period = np.divmod(self.proposed, max(1, len(self.words)))
        start, end = place.copy(), place.copy()
        for level in reversed(range(len(self.names))):
            name, size = self.names[level], 1 << level
            ahead = np.minimum(end + period, len(self.words) - 1)
            equal = (name[end] == name[ahead]) & (name[end] >= 0) & (end + period < len(self.words))
            end = np.where(equal, end + size, end)
            behind = np.maximum(start - size, 0)
            equal = (name[behind] == name[behind + period]) & (name[behind] >= 0) & (start >= size)
            start = np.where(equal, start - size, start)
        length = end - start + period
        fits = length >= np.maximum(shortest, 2 * period)
        start, length, period = start[fits], length[fits], period[fits]
        order = np.lexsort((period, length, start))  # multiples of a period cover the same stretch
        start, length, period = start[order], length[order], period[order]
        new = np.ones(len(start), dtype=bool)
        new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
        start, length, period = start[new], length[new], period[new]
        order = np.lexsort((period, start))
        return start[order], length[order], period[order]


def _collapse(texts: list[list[bytes]], shortest: int) -> tuple:
    """For texts as words: runs per text, the runs with starts inside their texts, and what is left of each text."""
    numbers: dict[bytes, int] = {}
    coded, ends = [], []
    for k, words in enumerate(texts):
        coded += [numbers.setdefault(word, len(numbers)) for word in words]
        coded.append(-1 - k)  # parts the texts
        ends.append(len(coded))
    start, length, period = BasicFactors(np.array(coded, dtype=np.int64)).runs(shortest)
    repeats = np.zeros(len(coded) + 1, dtype=np.int64)
    np.add.at(repeats, start + period, 1)
    np.add.at(repeats, start + length, -1)
    dropped = np.cumsum(repeats) > 0
    owner = np.searchsorted(ends, start, side="right")
    begins = np.array([0, *ends[:-1]])
    left = []
    for words, begin, hit in zip(texts, begins, np.bincount(owner, minlength=len(texts))):
        if hit:
            keep = ~dropped[begin:begin + len(words)]
            words = [words[i] for i in np.flatnonzero(keep).tolist()]
        left.append(b" ".join(words).decode())
    return np.bincount(owner, minlength=len(texts)), start - begins[owner], length, period, left


def find_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
              shortest: int = SHORTEST) -> DataFrame:
    """One row per document: doc_id, n_words, its runs (start, length, period) and the collapsed text.

    A word is left out of the collapsed text if any run contains it after that run's first period.
    The words that stay are joined by single spaces.
    """
    rows = documents_of(docs, id_column, text_column)
    key = rows.schema["doc_id"].dataType.simpleString()
    run_type = "array<struct<start:bigint,length:bigint,period:bigint>>"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: list[list[bytes]] = []
            first, held = 0, 0
            for row, text in enumerate(batch.column(1), start=1):
                texts.append((text.as_py() or "").encode().split())
                held += len(texts[-1])
                if held < WORDS_AT_ONCE and row < batch.num_rows:
                    continue
                counts, start, length, period, left = _collapse(texts, shortest)
                runs = pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in (start, length, period)],
                                                  names=["start", "length", "period"])
                offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, row - first), pa.array([len(t) for t in texts], pa.int64()),
                     pa.ListArray.from_arrays(offsets, runs), pa.array(left, pa.string())],
                    names=["doc_id", "n_words", "runs", "collapsed"])
                texts, first, held = [], row, 0

    return rows.mapInArrow(find, f"doc_id {key}, n_words bigint, runs {run_type}, collapsed string")
