"""Exact deduplication against a persistent digest index, in Spark SQL expressions only.

The index is a table bucketed and sorted by text digest. New documents are grouped by digest first, so a text with
very many copies reaches the join as one row. A sort-merge join with the index then finds the digests that are new,
and these are appended. The index side is neither shuffled nor rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 64


def text_digest(text: Column) -> Column:
    """SHA-256 of a text in which each run of white space (U+0020, U+0009 to U+000D) is one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


class DigestIndex:
    """Digests of all texts seen so far, each with the id of the row that stays: columns ``digest, keep_id``.

    The files stay at ``path`` between runs. ``name`` is how this session's catalog refers to them.
    """

    def __init__(self, spark: SparkSession, path: str, name: str, buckets: int = BUCKETS) -> None:
        self.spark, self.name = spark, name
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} (digest STRING, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{path}'"
        )
        self.buckets = buckets

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def add(self, heads: DataFrame) -> None:
        """Append the digests of ``heads (digest, keep_id)`` that the index lacks; each digest must come once."""
        fresh = heads.join(self.read().hint("merge"), "digest", "left_anti")
        # By bucket number, so that a bucket gets one file whatever the number of tasks.
        bucket = F.pmod(F.hash("digest"), F.lit(self.buckets))
        fresh.select("digest", "keep_id").repartition(self.buckets, bucket).write.insertInto(self.name)


def exact_duplicates(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text: Column | str = "text") -> DataFrame:
    """Add ``docs`` to the index and say for each row which row of its equals stays.

    Returns one row per input row: the id, ``keep_id`` (the id in the index: the smallest of the batch that brought
    the text first), ``group_size`` (equal texts in this batch), ``kept`` and ``text_sha256``. Texts are equal when
    :func:`text_digest` is. Null, empty and blank texts follow the same rule. A text that only rows without an id
    have gets a null ``keep_id``, and such rows are kept. Rows that share an id and a text give equal rows.
    """
    text = F.col(text) if isinstance(text, str) else text
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_digest(text).alias("digest"))
    groups = rows.groupBy("digest").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
    index.add(groups.where("keep_id is not null").select("digest", "keep_id"))
    settled = groups.select("digest", "group_size").join(index.read().hint("merge"), "digest", "left")
    marked = rows.join(settled, "digest")
    kept = F.coalesce(F.col("id") == F.col("keep_id"), F.col("keep_id").isNull())
    return marked.select(F.col("id").alias(id_col), "keep_id", "group_size", kept.alias("kept"), F.col("digest").alias("text_sha256"))
