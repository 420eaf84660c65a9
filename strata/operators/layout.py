"""Physical layout jobs: compaction and Z-order clustering, written to a new path."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.stats import rank_among

Z_BITS = 8


def compact(df: DataFrame, path: str, max_rows_per_file: int = 1_000_000, fmt: str = "parquet", rows: int | None = None) -> int:
    """Rewrite a table as few large files, at most ``max_rows_per_file`` rows each.

    The row count (``rows`` if known, else a scan, footer-only for Parquet) fixes the file count; rows are
    spread evenly over that many tasks and ``maxRecordsPerFile`` guarantees the cap,
    so each task writes at most one extra file. Returns the number of tasks.
    """
    rows = df.count() if rows is None else rows
    files = max(1, math.ceil(rows / max_rows_per_file))
    (
        df.repartition(files)
        .write.format(fmt)
        .mode("errorifexists")
        .option("maxRecordsPerFile", max_rows_per_file)
        .save(path)
    )
    return files


def _bucket(c: Column, splits: Sequence[float], bits: int) -> Column:
    """Rank bucket of a value among sorted split points, spread over 1..2^bits-1; null is 0.

    Spreading the rank over the whole bit range lets a column with few distinct
    values still own high-order bits of the interleaved key.
    """
    top = (1 << bits) - 1
    if not splits:
        return F.when(c.isNull(), F.lit(0)).otherwise(F.lit(1)).cast("long")
    rank = rank_among(c.cast("double"), [F.lit(float(s)) for s in splits])
    scaled = F.floor(rank * F.lit((top - 1) / len(splits))) + 1
    return F.when(c.isNull(), F.lit(0)).otherwise(scaled).cast("long")


def z_value(a: Column, b: Column, bits: int = Z_BITS) -> Column:
    """Interleave the low ``bits`` bits of two non-negative integers (a in the odd bits)."""
    z = F.lit(0).cast("long")
    for i in range(bits):
        z = z.bitwiseOR(F.shiftleft(F.shiftright(a, i).bitwiseAND(1), 2 * i + 1))
        z = z.bitwiseOR(F.shiftleft(F.shiftright(b, i).bitwiseAND(1), 2 * i))
    return z


def zorder(
    df: DataFrame,
    path: str,
    columns: Sequence[str],
    files: int,
    bits: int = Z_BITS,
    fmt: str = "parquet",
) -> None:
    """Rewrite a table clustered along a Z-order curve of two columns.

    Each column is mapped to rank buckets by an approximate quantile sketch (one
    aggregate, a few hundred numbers returned; the bucket is a binary search over
    literal split points), the buckets are bit-interleaved,
    and the rows are range-partitioned into ``files`` files and sorted within them,
    so every file spans a narrow range of both columns.
    """
    if len(columns) != 2:
        raise ValueError("zorder clusters exactly two columns")
    n = (1 << bits) - 2
    qs = [i / n for i in range(1, n)]
    as_num = {c: F.col(c).cast("double") if dict(df.dtypes)[c] != "timestamp" else F.unix_micros(F.col(c)).cast("double") for c in columns}
    sketch = df.agg(*[F.percentile_approx(as_num[c], qs, 10_000).alias(c) for c in columns]).first()
    buckets = []
    for c in columns:
        splits = sorted(set(sketch[c] or []))
        buckets.append(_bucket(as_num[c], splits, bits))
    # Buckets first, as columns, so the interleaving reads each one instead of
    # repeating its comparisons for every bit.
    with_buckets = df.withColumns({"_za": buckets[0], "_zb": buckets[1]})
    (
        with_buckets.withColumn("_z", z_value(F.col("_za"), F.col("_zb"), bits))
        .drop("_za", "_zb")
        .repartitionByRange(files, "_z")
        .sortWithinPartitions("_z")
        .drop("_z")
        .write.format(fmt)
        .mode("errorifexists")
        .save(path)
    )


def file_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per data file: rows and min/max of each column (what a reader can skip on)."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return df.groupBy(F.col("_metadata.file_path").alias("file")).agg(*aggs)


def files_for(rows: int, rows_per_file: int = 1_000_000, least: int = 8) -> int:
    """How many files a table of ``rows`` rows is written to; small tables get ``least``, so that reads can skip some."""
    return max(least, math.ceil(rows / rows_per_file))


class ClusteredTable:
    """A table with an index of each file's value ranges, so that selective reads open only files that can match.

    The index is a small table beside the data, one row per file, made by one scan after the table was written.
    """

    def __init__(self, spark: SparkSession, path: str, index_path: str, columns: Sequence[str], schema: T.StructType) -> None:
        self.spark, self.index_path, self.columns = spark, index_path, tuple(columns)
        self.table = spark.read.schema(schema).parquet(path)

    def build_index(self) -> None:
        file_ranges(self.table, self.columns).coalesce(1).write.parquet(self.index_path)

    def read(self, **ranges: tuple[object, object]) -> tuple[DataFrame, int, int]:
        """Rows whose values lie within ``ranges``, ends included, and how many files are opened and skipped for them.

        A null never lies within a range; columns without a range may hold anything.
        """
        index = self.spark.read.parquet(self.index_path)
        meets, matches = F.lit(True), F.lit(True)
        for column, (low, high) in ranges.items():
            meets &= (F.col(f"min_{column}") <= F.lit(high)) & (F.col(f"max_{column}") >= F.lit(low))
            matches &= F.col(column).between(F.lit(low), F.lit(high))
        files = [r.file for r in index.where(meets).select("file").collect()]
        return self.table.where(F.col("_metadata.file_path").isin(files) & matches), len(files), index.count() - len(files)
