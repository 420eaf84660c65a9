"""Tables of very many small files, on rows built here."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from strata.sources.small_files import count_small_files, read_small_files, write_file_per_value


def test_every_value_gets_one_file_and_all_rows_come_back(spark, scratch):
    """One value has more rows than a batch, one is null and one is the text that stands for null elsewhere."""
    name = F.when(F.col("id") < 25_000, "large").when(F.col("id") < 25_010, None).when(F.col("id") < 25_020, "None").otherwise((F.col("id") % 300).cast("string"))
    rows = spark.range(26_000).select(
        "id", name.alias("name"), F.when(F.col("id") % 3 == 0, float("nan")).when(F.col("id") % 3 == 1, 0.5).alias("score"),
        F.timestamp_micros(F.col("id") * 1_000_003).alias("at"), F.date_add(F.lit(dt.date(1900, 1, 1)), F.col("id").cast("int")).alias("day"),
        F.array(F.col("id").cast("string")).alias("tags"),
    )
    assert write_file_per_value(rows, f"{scratch}/t", "name") == 303
    assert len(list(Path(f"{scratch}/t").rglob("*.parquet"))) == 303
    assert count_small_files(spark, f"{scratch}/t") == 26_000
    for back in (read_small_files(spark, f"{scratch}/t", rows.schema), spark.read.option("recursiveFileLookup", True).parquet(f"{scratch}/t")):
        assert back.dtypes == rows.dtypes
        assert sorted(map(repr, back.collect())) == sorted(map(repr, rows.collect()))
    with pytest.raises(FileExistsError):
        write_file_per_value(rows, f"{scratch}/t", "name")


def test_a_table_without_rows(spark, scratch):
    rows = spark.range(0).select(F.col("id").cast("string").alias("name"))
    assert write_file_per_value(rows, f"{scratch}/t", "name") == 0
    assert count_small_files(spark, f"{scratch}/t") == 0
    assert read_small_files(spark, f"{scratch}/t", rows.schema).collect() == []
