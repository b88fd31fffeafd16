"""Severity of toxic language, by cumulative-link ordinal regression on sparse text features.

For ordered grades 0 < 1 < ... the model says ``P(grade >= k) = sigmoid(w.x - t[k])``: one weight
vector serves all thresholds t. Features are words and word beginnings, hashed into a table of
fixed size and scaled by the square root of the text's length. The score is the expected
severity, the sum of these probabilities.

Where labels only tell toxic from clean, :func:`grades` orders the toxic texts by how strongly
their features are tied to the toxic label.

Defined results: null and empty texts and texts without words have severity 0 and are not toxic;
null labels are left out of the fit. Without labels of both kinds nothing is toxic. Texts are
scored whole and row by row, so repeated rows, ties and extra columns change nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.llm.storage import documents_of

FEATURE_BITS = 18
STEM_LENGTHS = (5, 7)
SCALE = 10.0  # makes steps of the fit and features alike in size
LEVELS = 3
FIT_ROWS = 10_000  # upper bound of labelled texts in a fit
CACHED_WORDS = 500_000
WORD = re.compile(r"\w+")


def _features(run: str) -> list[int]:
    """Feature numbers of a run of characters without white space."""
    return [xxhash.xxh3_64_intdigest(f"{n}:{word[:n]}" if n else word) & ((1 << FEATURE_BITS) - 1)
            for word in WORD.findall(run) for n in (0, *STEM_LENGTHS) if n < len(word)]


def text_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of one text."""
    runs = (text or "").lower().split()
    found, counts = np.unique(np.array([f for run in runs for f in _features(run)], dtype=np.int32),
                              return_counts=True)
    return found, (SCALE * counts / np.sqrt(max(1, len(runs)))).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class SeverityModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, scores: np.ndarray) -> np.ndarray:
        """P(grade >= k) for k = 1, 2, ... in columns."""
        return _sigmoid(np.asarray(scores)[:, None] - self.thresholds[None, :])


def grades(features: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, levels: int = LEVELS) -> np.ndarray:
    """0 for clean texts; toxic ones in ``levels`` equal parts by their mean log-odds of being toxic."""
    seen = np.full((2, 1 << FEATURE_BITS), 0.5)
    for (found, _), label in zip(features, toxic):
        seen[int(label), found] += 1
    odds = np.log(seen[1] / (toxic.sum() + 1)) - np.log(seen[0] / ((~toxic).sum() + 1))
    strength = np.array([np.clip(odds[f], 0, None) @ v if len(f) else 0.0 for f, v in features])
    cuts = np.quantile(strength[toxic], np.arange(1, levels) / levels)
    return np.where(toxic, 1 + np.searchsorted(cuts, strength, side="right"), 0)


def fit_severity(features: list[tuple[np.ndarray, np.ndarray]], grade: np.ndarray, penalty: float = 1e-4,
                 steps: int = 200, rate: float = 0.1) -> SeverityModel:
    """Maximum-likelihood weights and ordered thresholds, by gradient steps on all rows."""
    top = int(grade.max())
    rows = np.repeat(np.arange(len(features)), [len(f) for f, _ in features])
    used, columns = np.unique(np.concatenate([f for f, _ in features]), return_inverse=True)
    values = np.concatenate([v for _, v in features]).astype(np.float64)
    # Thresholds are the first one and the logarithms of the steps between them, so they stay in order.
    point = np.concatenate([np.zeros(len(used)), [2.0], np.zeros(top - 1)])
    mean, square = np.zeros_like(point), np.zeros_like(point)
    for step in range(1, steps + 1):
        weights, gaps = point[:len(used)], np.exp(point[len(used) + 1:])
        thresholds = point[len(used)] + np.concatenate([[0], np.cumsum(gaps)])
        score = np.bincount(rows, values * weights[columns], minlength=len(features))
        bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
        lower, upper = _sigmoid(score - bounds[grade]), _sigmoid(score - bounds[grade + 1])
        chance = np.maximum(lower - upper, 1e-12)
        by_score = (lower + upper - 1) / len(features)
        by_threshold = (np.bincount(grade, lower * (1 - lower) / chance, minlength=top + 2)[1:top + 1]
                        - np.bincount(grade + 1, upper * (1 - upper) / chance, minlength=top + 2)[1:top + 1]) / len(features)
        slope = np.concatenate([np.bincount(columns, values * by_score[rows], minlength=len(used)) + penalty * weights,
                                [by_threshold.sum()], gaps * np.cumsum(by_threshold[::-1])[::-1][1:]])
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        point = point - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    full = np.zeros(1 << FEATURE_BITS)
    full[used] = point[:len(used)]
    return SeverityModel(full, point[len(used)] + np.concatenate([[0], np.cumsum(np.exp(point[len(used) + 1:]))]))


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "toxic", fit_rows: int = FIT_ROWS) -> SeverityModel | None:
    """Fit on at most about ``fit_rows`` labelled texts, chosen by a hash of their key.

    None when the labels are not of both kinds.
    """
    known = labels.select(F.col(id_column).alias("doc_id"), F.col(label_column).cast("int").alias("label")).where(
        "label is not null")
    share = min(1.0, fit_rows / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.lit(int(share * (1 << 20))))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_features(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f.tobytes() for f, _ in found], pa.binary()),
                 pa.array([v.tobytes() for _, v in found], pa.binary())], names=["label", "features", "counts"])

    rows = (documents_of(docs, id_column, text_column).join(known, "doc_id").select("label", "text")
            .mapInArrow(describe, "label int, features binary, counts binary").toArrow())
    toxic = np.array(rows["label"].to_pylist(), dtype=np.int64) > 0
    if not toxic.any() or toxic.all():
        return None
    features = [(np.frombuffer(f, np.int32), np.frombuffer(v, np.float32))
                for f, v in zip(rows["features"].to_pylist(), rows["counts"].to_pylist())]
    return fit_severity(features, grades(features, toxic))


class _RunWeights(dict):
    """Summed weights by run of characters, worked out once."""

    def __init__(self, weights: np.ndarray):
        super().__init__()
        self.weights = weights

    def __missing__(self, run: str) -> float:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[run] = weight = float(self.weights[_features(run)].sum())
        return weight


def score_severity(docs: DataFrame, model: SeverityModel | None, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, expected_severity, p_toxic and toxic (p_toxic of one half or more)."""
    source = documents_of(docs, id_column, text_column)
    if model is None:
        return source.select("doc_id", F.lit(0.0).alias("expected_severity"), F.lit(0.0).alias("p_toxic"),
                             F.lit(False).alias("toxic"))
    held = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = _RunWeights(held.value.weights)
        for batch in batches:
            scores = []
            for text in batch.column(1):
                runs = (text.as_py() or "").lower().split()
                scores.append(SCALE * sum(map(weights.__getitem__, runs)) / np.sqrt(len(runs)) if runs else -np.inf)
            chances = held.value.at_least(np.array(scores))
            chances[np.isneginf(scores)] = 0
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(chances.sum(axis=1)), pa.array(chances[:, 0]), pa.array(chances[:, 0] >= 0.5)],
                names=["doc_id", "expected_severity", "p_toxic", "toxic"])

    key = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(score, f"doc_id {key}, expected_severity double, p_toxic double, toxic boolean")
