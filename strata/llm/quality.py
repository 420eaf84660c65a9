"""Document quality by a regularised quadratic discriminant over text statistics.

Each class (keep, reject) is one Gaussian over transformed statistics of the whole text. Its covariance is shrunk
towards its diagonal and towards the pooled covariance, so rare classes and statistics that hardly vary stay usable.
The score compares the two log densities, each from a Mahalanobis distance through a Cholesky factor computed once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.textbytes import text_slices, word_hashes

#: Kinds of bytes that are counted: what marks tables, shouting, markup and noise.
_KINDS = {"capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "stops": b".,;:?", "bangs": b"!", "symbols": b"#$%&*+=@^_~<>{}[]\\/|", "bars": b"|", "breaks": b"\n"}
STATISTICS = ("length", *_KINDS, "repeats", "long_words")
#: Bytes (and words) of neutral text that every rate is diluted with, so short texts are not judged by one sign.
_NEUTRAL = 60
_NEUTRAL_WORDS = 12
SHRINK = 0.02

_IS = np.zeros((256, len(_KINDS)), dtype=np.uint8)
for _k, _bytes in enumerate(_KINDS.values()):
    _IS[list(_bytes), _k] = 1


def measure(texts: pa.Array) -> np.ndarray:
    """The statistics named in ``STATISTICS`` of every whole text, a row each."""
    rows = [np.empty((0, len(STATISTICS)))]
    for first, last, data, bounds in text_slices(texts):
        sizes = np.diff(bounds)
        heads = np.minimum(bounds[:-1], max(len(data) - 1, 0))
        columns = []
        for k in range(len(_KINDS)):
            counts = np.add.reduceat(_IS[data, k], heads, dtype=np.int64) if len(data) else np.zeros(last - first)
            columns.append(np.sqrt(np.where(sizes > 0, counts, 0) / (sizes + _NEUTRAL)))
        words, begins = word_hashes(data, bounds)
        distinct = np.array([len(np.unique(words[begins[k] : begins[k + 1]])) for k in range(last - first)])
        count = np.diff(begins)
        repeats = (count - distinct) / (count + _NEUTRAL_WORDS)
        long_words = np.log((sizes + 6 * _NEUTRAL_WORDS) / (count + _NEUTRAL_WORDS))
        rows.append(np.column_stack([np.log1p(count), *columns, repeats, long_words]))
    return np.concatenate(rows)


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text: Column | str = "text") -> DataFrame:
    """``id, x``: the statistics of every whole text; null counts as empty."""
    text = F.col(text) if isinstance(text, str) else text

    @F.arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        values = measure(texts)
        return pa.ListArray.from_arrays(np.arange(0, values.size + 1, len(STATISTICS), dtype=np.int32), values.reshape(-1))

    return docs.select(F.col(id_col).cast("long").alias("id"), statistics(F.coalesce(text, F.lit(""))).alias("x"))


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Per class: log share of the training rows, mean, inverse Cholesky factor of the covariance, and its log determinant."""

    classes: tuple[tuple[float, np.ndarray, np.ndarray, float], ...]
    share: float

    @classmethod
    def fit(cls, labelled: DataFrame, shrink: float = SHRINK) -> QuadraticDiscriminant:
        """Learn from all rows of ``labelled (x, label)``, label 0 or 1. Spark adds up the moments; two rows come back."""
        size = len(STATISTICS)
        pairs = [(i, j) for i in range(size) for j in range(i, size)]
        sums = [F.sum(F.col("x")[i]) for i in range(size)] + [F.sum(F.col("x")[i] * F.col("x")[j]) for i, j in pairs]
        rows = {r[0]: r for r in labelled.where("label in (0, 1)").groupBy("label").agg(F.count("*"), *sums).collect()}
        total = sum(r[1] for r in rows.values())
        if len(rows) < 2 or min(r[1] for r in rows.values()) < 2:
            return cls((), rows[1][1] / total if 1 in rows else float(not rows))
        moments = []
        for label in (0, 1):
            count = rows[label][1]
            mean = np.array(rows[label][2 : 2 + size]) / count
            covariance = np.zeros((size, size))
            for (i, j), value in zip(pairs, rows[label][2 + size :]):
                covariance[i, j] = covariance[j, i] = value / count - mean[i] * mean[j]
            moments.append((count, mean, covariance))
        pooled = sum(count * covariance for count, _, covariance in moments) / total
        classes = []
        for count, mean, covariance in moments:
            covariance = (1 - shrink) * covariance + shrink / 2 * (np.diag(np.diag(covariance)) + pooled) + 1e-6 * np.eye(size)
            factor = np.linalg.cholesky(covariance)
            classes.append((float(np.log(count / total)), mean, np.linalg.inv(factor), 2 * float(np.log(np.diag(factor)).sum())))
        return cls(tuple(classes), rows[1][1] / total)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of statistics. With a single known class, its share for every row."""
        if not self.classes:
            return np.full(len(x), self.share)
        bad, good = (prior - 0.5 * (logdet + (((x - mean) @ inverse.T) ** 2).sum(axis=1)) for prior, mean, inverse, logdet in self.classes)
        return 1 / (1 + np.exp(np.clip(bad - good, -700, 700)))


def score(model: QuadraticDiscriminant, text: Column) -> Column:
    """The chance that each whole text is worth keeping, 0 to 1; null counts as empty. Nothing is shuffled for it."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(measure(texts)))

    return scored(F.coalesce(text, F.lit("")))


def is_held_out(id_: Column, folds: int = 5) -> Column:
    """Whether a row is kept from training: one in ``folds``, by a checksum of its id."""
    return F.coalesce(F.crc32(id_.cast("string")) % folds == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: Column | str = "text", label: str = "quality") -> QuadraticDiscriminant:
    """Fit a classifier on all labelled documents that are not held out. Only ids and statistics are shuffled."""
    known = labels.select(F.col(id_col).cast("long").alias("id"), F.col(label).cast("int").alias("label")).where(~is_held_out(F.col("id"))).distinct()
    return QuadraticDiscriminant.fit(text_statistics(docs, id_col, text).join(known, "id"))
