"""Quality rules: plain limits on document statistics, then boosted trees learned from labelled documents.

The trees are monotonic in chosen statistics: more symbols, capitals or repetition never make a document better, whatever
the labelled rows suggest. A fitted model is a few flat numpy arrays, so a task scores whole columns at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Counted in every text. Words are what ASCII white space separates.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_digits", "n_stops", "n_bangs", "n_lines")
_SYMBOLS = b"#*$%&|<>"
_SPACE = b" \t\n\v\f\r"

#: The statistics that trees see, made of the counts, and whether a greater value may only lower the score (-1).
FEATURES = {"length": 0, "word_length": 0, "symbols": -1, "dup_lines": -1, "repeats": -1, "capitals": -1, "digits": -1, "stops": 0, "bangs": -1, "line_length": 0}

#: A text with fewer words fails, and so does one in which more than half of the words stand in repeated runs.
LEAST_WORDS = 50
MOST_REPEATED = 50
#: Documents with a lower score than this are rejected.
LEAST_SCORE = 0.3
#: At most so many labelled rows are used to fit the trees.
SAMPLE = 20_000


def _repeat_words(words: list[bytes]) -> int:
    """Words that lie in a run of three which occurs at least twice, the first occurrence included."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)[1]
    _, run, times = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
    again = np.append(times[run] > 1, [False, False])
    again[2:] |= again[:-2] | again[1:-1]
    again[1] |= again[0]
    return int(again.sum())


def count(text: str) -> tuple[int, ...]:
    """The ``COUNTS`` of one whole text."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip(_SPACE)]
    found = lambda kind: len(data) - len(data.translate(None, kind))
    capitals = sum(map(str.isupper, text)) if not text.isascii() else found(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    return len(words), len(text) - found(_SPACE), found(_SYMBOLS), len(lines) - len(set(lines)), _repeat_words(words), capitals, found(b"0123456789"), found(b".,;:?"), found(b"!"), len(lines)


def text_counts(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``id_col`` and the ``COUNTS`` of every whole text; null counts as empty. Nothing is shuffled."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([count(t.as_py()) for t in batch["text"]], dtype=np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays([batch["id"], *[pa.array(rows[:, k].copy()) for k in range(len(COUNTS))]], ["id", *COUNTS])

    given = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return given.mapInArrow(measured, "id long, " + ", ".join(f"{c} long" for c in COUNTS)).withColumnRenamed("id", id_col)


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """The ``FEATURES`` of documents, a row each, from their counts. A few neutral words dilute the rates of short texts."""
    c = {name: np.asarray(values, dtype=np.float64) for name, values in counts.items()}
    words, chars = c["n_words"] + 5, c["word_chars"] + 30
    columns = [np.log(words), chars / words, c["n_symbols"] / chars, c["n_dup_lines"] / (c["n_lines"] + 2), c["n_repeat_words"] / words, c["n_capitals"] / chars, c["n_digits"] / chars, c["n_stops"] / words, c["n_bangs"] / words, np.log(chars / (c["n_lines"] + 1))]
    return np.column_stack(columns)


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees as arrays of ``(tree, node)``: node k has the children 2k+1 and 2k+2."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log odds of label 1 for each row of ``x``; all rows take one step down a tree at a time."""
        total = np.full(len(x), self.start)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range((inner + 1).bit_length() - 1):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return total

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(x), -500, 500)))

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, monotone: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 64, ridge: float = 1.0) -> BoostedTrees:
        """Boost ``trees`` trees on the logistic loss. ``monotone`` is -1, 0 or 1 for each column of ``x``.

        A split on a monotonic column is only taken if the values of its sides stand in that order, and everything
        below either side stays on its side of their middle. Without rows, or with one label, every score is near the
        share of label 1.
        """
        inner = (1 << depth) - 1
        share = (y.sum() + 0.5) / (len(y) + 1)
        model = cls(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), float(np.log(share / (1 - share))))
        if not len(y) or y.min() == y.max():
            return model
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
        places = np.column_stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, x.T)])
        margin = np.full(len(y), model.start)
        for tree in range(trees):
            chance = 1 / (1 + np.exp(-margin))
            pull, weight = y - chance, chance * (1 - chance)
            node, low, high = np.zeros(len(y), np.int64), np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
            for k in range(inner):
                here = np.flatnonzero(node == k)
                low[2 * k + 1 : 2 * k + 3], high[2 * k + 1 : 2 * k + 3] = low[k], high[k]
                split = _best_split(places[here], pull[here], weight[here], cuts, monotone, ridge, low[k], high[k])
                if split is None:
                    node[here] = 2 * k + 1
                    continue
                column, cut, middle = split
                model.feature[tree, k], model.threshold[tree, k] = column, cuts[column][cut]
                node[here] = 2 * k + 1 + (places[here, column] > cut)
                if monotone[column]:
                    less, more = (2 * k + 1, 2 * k + 2) if monotone[column] > 0 else (2 * k + 2, 2 * k + 1)
                    high[less], low[more] = middle, middle
            sums = [np.bincount(node - inner, v, inner + 1) for v in (pull, weight)]
            model.leaf[tree] = rate * np.clip(sums[0] / (sums[1] + ridge), low[inner:], high[inner:])
            margin += model.leaf[tree][node - inner]
        return model


def _best_split(places: np.ndarray, pull: np.ndarray, weight: np.ndarray, cuts: list[np.ndarray], monotone: np.ndarray, ridge: float, low: float, high: float) -> tuple[int, int, float] | None:
    """The column and cut that lower the loss most, and the middle of the two sides' values; None if no cut helps."""
    best, found = 1e-6, None
    gain = lambda value, g, h: value * g - 0.5 * value**2 * (h + ridge)
    for column, cut in enumerate(cuts):
        if not len(cut) or not len(places):
            continue
        g, h = (np.cumsum(np.bincount(places[:, column], v, len(cut) + 1)) for v in (pull, weight))
        left, right = (np.clip(a / (b + ridge), low, high) for a, b in ((g[:-1], h[:-1]), (g[-1] - g[:-1], h[-1] - h[:-1])))
        whole = np.clip(g[-1] / (h[-1] + ridge), low, high)
        gains = gain(left, g[:-1], h[:-1]) + gain(right, g[-1] - g[:-1], h[-1] - h[:-1]) - gain(whole, g[-1], h[-1])
        gains[monotone[column] * (right - left) < 0] = -np.inf
        k = int(np.argmax(gains))
        if gains[k] > best:
            best, found = gains[k], (column, k, (left[k] + right[k]) / 2)
    return found


def train(counts: DataFrame, labels: DataFrame, id_col: str = "doc_id", label: str = "quality", sample: int = SAMPLE) -> BoostedTrees:
    """Fit trees on labelled documents, at most ``sample`` of them, drawn evenly by a hash so that reruns agree."""
    known = labels.select(F.col(id_col).cast("long").alias(id_col), F.col(label).cast("int").alias("label")).where("label in (0, 1)").distinct()
    drawn = counts.join(known, id_col).orderBy(F.xxhash64(id_col), id_col, "label", *COUNTS).limit(sample).toPandas()
    return BoostedTrees.fit(features({c: drawn[c].to_numpy() for c in COUNTS}), drawn["label"].to_numpy(dtype=np.float64), np.array(list(FEATURES.values())))


def tree_score(model: BoostedTrees) -> Column:
    """Chance of label 1 for each row of :func:`text_counts`."""

    @F.arrow_udf("double")
    def scored(*counts: pa.Array) -> pa.Array:
        return pa.array(model.score(features({c: a.to_numpy(zero_copy_only=False) for c, a in zip(COUNTS, counts)})))

    return scored(*[F.col(c) for c in COUNTS])


def apply_rules(docs: DataFrame, labels: DataFrame, run_dir: str, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``id_col``, its counts, ``base_failed``, ``score`` and ``kept``.

    ``base_failed``: fewer than 50 words, or more than half of all words in repeated runs of three. ``kept``: not failed,
    and a score of at least 0.3. Null texts count as empty and fail. Repeated rows are judged one by one. A document
    labelled twice in different ways counts once each way; labels other than 0 and 1 and rows without an id teach
    nothing. Texts are read once: the counts are stored under ``run_dir``. Other columns are not read.
    """
    counts = text_counts(docs, id_col, text)
    counts.write.parquet(f"{run_dir}/counts")
    counts = docs.sparkSession.read.schema(counts.schema).parquet(f"{run_dir}/counts")
    model = train(counts, labels, id_col)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    judged = counts.withColumns({"base_failed": failed, "score": tree_score(model)})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= LEAST_SCORE))
