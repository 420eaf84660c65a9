"""Near-duplicate embeddings through iterative quantisation and multi-index Hamming tables.

Rotations are learned on a sample so that the signs of the rotated vectors are balanced binary codes that keep angles.
Each table indexes all codes by bits of its own. Vectors that agree in a table's bits meet in a bucket and are
compared there by their exact cosine. Equal vectors are one class from the start. Buckets are compared two bounded
blocks at a time, and tasks return counts and one link for each two groups they join, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.graph import connected_components

#: Rows that the rotation is learned on, at most. Every row is indexed and compared.
SAMPLE = 20_000
#: Expected share of pairs at exactly the threshold that some table brings together; closer pairs are found more surely.
RECALL = 0.98
#: Trial pairs of each kind that the number of tables is measured on.
TRIALS = 4000
BLOCK = 2048


def learn_rotation(sample: np.ndarray, bits: int = 64, rounds: int = 30, seed: int = 0) -> np.ndarray:
    """A ``dimensions x bits`` projection whose signs are the codes: principal axes, rotated towards the corners of a cube."""
    sample = sample - 0.0
    bits = min(bits, sample.shape[1])
    _, _, axes = np.linalg.svd(sample, full_matrices=False)
    axes = np.vstack([axes, np.eye(sample.shape[1])])[:bits].T
    flat = sample @ axes
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(bits, bits)))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(flat @ rotation >= 0, 1.0, -1.0).T @ flat)
        rotation = (left @ right).T
    return axes @ rotation


def _pairs_at(sample: np.ndarray, cosine: float, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Pairs at exactly this cosine: sampled vectors turned in a random direction, and turned towards another sampled one."""
    ones = sample[rng.integers(len(sample), size=2 * TRIALS)]
    aside = np.vstack([rng.normal(size=(TRIALS, sample.shape[1])), sample[rng.integers(len(sample), size=TRIALS)] + rng.normal(scale=1e-3, size=(TRIALS, sample.shape[1]))])
    aside -= (aside * ones).sum(axis=1, keepdims=True) * ones
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
    return ones, cosine * ones + math.sqrt(max(0.0, 1 - cosine * cosine)) * aside


def choose_tables(sample: np.ndarray, rows: int, cosine: float, recall: float = RECALL, seed: int = 0) -> list[np.ndarray]:
    """Projections of the tables, whose signs are their keys: longer with more rows, and as many as the recall needs.

    Tables that share bits fail on the same pairs, so no bit is used twice: when one rotation's bits are used up, the
    next is learned from another start. Tables are added until enough trial pairs at the threshold share a key, both
    of those in random directions and of those between sampled vectors.
    """
    rng = np.random.default_rng(seed)
    # Codes fit the vectors they were learned on better than others, so trial pairs come from the other half.
    learned, unseen = (sample[::2], sample[1::2]) if len(sample) > 1 else (sample, sample)
    ones, others = _pairs_at(unseen, cosine, rng)
    width = min(sample.shape[1], 31, max(8, round(math.log2(max(rows, 2))) - 1))
    met = np.zeros(len(ones), bool)
    tables: list[np.ndarray] = []
    turn = 0
    while True:
        # Learned codes could turn out alike, and leave out directions of long vectors. So every other rotation is random.
        rotation = np.linalg.qr(rng.normal(size=(sample.shape[1], min(64, sample.shape[1]))))[0] if turn % 2 else learn_rotation(learned, seed=seed + turn)
        turn += 1
        deck = rng.permutation(rotation.shape[1])
        for k in range(0, len(deck) - width + 1, width):
            table = rotation[:, deck[k : k + width]]
            tables.append(table)
            met |= ((ones @ table >= 0) == (others @ table >= 0)).all(axis=1)
            if min(met[:TRIALS].mean(), met[TRIALS:].mean()) >= recall:
                return tables


def _unit(vectors: pa.Array, dtype: str) -> np.ndarray:
    rows = np.frombuffer(b"".join(vectors.to_pylist()), dtype=dtype).reshape(len(vectors), -1).astype(np.float64)
    # Parts are scaled first, so that squares of very large or small ones stay in range.
    rows /= np.abs(rows).max(axis=1, keepdims=True, initial=0)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _keys(tables: list[np.ndarray], dtype: str) -> Callable[[pa.Array], pa.Array]:
    projection, width = np.hstack(tables), tables[0].shape[1]
    weights = 1 << np.arange(width, dtype=np.int32)

    def keys(vectors: pa.Array) -> pa.Array:
        if not len(vectors):
            return pa.array([], pa.list_(pa.int32()))
        signs = _unit(vectors, dtype) @ projection >= 0
        values = signs.reshape(-1, width) @ weights
        return pa.ListArray.from_arrays(np.arange(0, len(values) + 1, len(tables), dtype=np.int32), values.astype(np.int32))

    return keys


def _compare(cosine: float, dtype: str) -> Callable[[pa.Table], pa.Table]:
    """Compare one block pair of a bucket: per class, how many other vectors it links to here first, and joining links."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, sizes, blocks = (table.column(c).to_numpy() for c in ("id", "size", "block"))
        keys = table.column("earlier").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        vectors = _unit(table.column("vector").combine_chunks(), dtype)
        one, two = (table.column(c)[0].as_py() for c in ("one", "two"))
        left, right = np.flatnonzero(blocks == one), np.flatnonzero(blocks == two)
        found = np.zeros(len(ids), np.int64)
        labels = np.arange(len(ids))
        for k in range(0, len(left), 256):
            rows = left[k : k + 256]
            near = vectors[rows] @ vectors[right].T >= cosine
            for i, row in enumerate(rows):
                partners = right[near[i]]
                partners = partners[partners > row] if one == two else partners
                # A pair that an earlier table has brought together is counted there.
                partners = partners[~(keys[partners] == keys[row]).any(axis=1)]
                found[row] += sizes[partners].sum()
                found[partners] += sizes[row]
                groups = np.unique(labels[np.append(partners, row)])
                if len(groups) > 1:
                    labels[np.isin(labels, groups)] = groups[0]
        hit = found > 0
        return pa.table({"id": ids[hit], "links": found[hit], "joined": ids[labels[hit]]})

    return run


def near_vectors(vectors: DataFrame, run_dir: str, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", cosine: float = 0.93, sample: int = SAMPLE) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``cosine``.

    Returns one row per input row: the id, ``n_links`` (other vectors linked directly), ``component_id`` (smallest id
    reachable over links) and ``kept`` (whether that is the row's own id). Links are exact; about ``RECALL`` of those
    at the threshold itself are found, and nearly all closer ones. Rows whose label is null, or whose vector is null,
    empty, zero or holds null, NaN or infinite parts, have no links. Vectors of another length are never compared.
    """
    spark = vectors.sparkSession
    # Single-precision parts are stored as they are, which halves what is moved; all sums are in double precision.
    dtype = "f4" if vectors.schema[vector_col].dataType.elementType.typeName() == "float" else "f8"
    parts = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    sound = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(parts, lambda x: x != 0)

    @F.arrow_udf("binary")
    def packed(rows: pa.Array) -> pa.Array:
        return pa.array([None if x is None else np.array(x, dtype).tobytes() for x in rows.to_pylist()], pa.binary())

    usable = F.when(sound & F.col(label_col).isNotNull() & F.col(id_col).isNotNull(), parts)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), packed(usable).alias("vector"))
    rows.write.parquet(f"{run_dir}/rows")
    rows = spark.read.schema(rows.schema).parquet(f"{run_dir}/rows")
    classes = rows.where("vector is not null").groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("size"))
    classes.write.parquet(f"{run_dir}/classes")
    classes = spark.read.schema(classes.schema).parquet(f"{run_dir}/classes").withColumn("length", F.octet_length("vector"))

    links = None
    for length, count in sorted((r["length"], r["count"]) for r in classes.groupBy("length").count().collect()):
        same = classes.where(F.col("length") == length)
        learned = same.orderBy(F.xxhash64("id")).limit(sample).select("vector").toArrow().column(0).combine_chunks()
        tables = choose_tables(_unit(learned, dtype), count, cosine)
        keyed = same.withColumn("keys", F.arrow_udf(_keys(tables, dtype), "array<int>")("vector"))
        dealt = keyed.select("*", F.posexplode("keys").alias("turn", "key")).withColumn("earlier", F.slice("keys", F.lit(1), F.col("turn")))
        bucket = ["label", "turn", "key"]
        buckets = dealt.groupBy(bucket).agg(F.count("*").alias("n")).where("n > 1").select(*bucket, F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
        dealt = dealt.join(buckets, bucket).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
        dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        dealt = dealt.select(*bucket, "id", "size", "vector", "earlier", "block", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
        found = dealt.groupBy(*bucket, "one", "two").applyInArrow(_compare(cosine, dtype), "id long, links long, joined long")
        links = found if links is None else links.unionByName(found)
    if links is None:
        links = spark.createDataFrame([], "id long, links long, joined long")
    links.write.parquet(f"{run_dir}/links")
    links = spark.read.parquet(f"{run_dir}/links")
    components = connected_components(links.select(F.col("id").alias("a"), F.col("joined").alias("b")), run_dir)

    named = classes.select("label", "vector", F.col("id").alias("node"), "size").join(components, "node", "left").join(links.groupBy(F.col("id").alias("node")).agg(F.sum("links").alias("links")), "node", "left")
    named = named.select("label", "vector", F.coalesce("component", "node").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("size") - 1).alias("n_links"))
    joined = rows.join(named, ["label", "vector"], "left").withColumn("component_id", F.coalesce("component", "id"))
    return joined.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))
