"""Partitioned parallel reads from a SQL database table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a table over JDBC as ``num_partitions`` range queries on a numeric column.

    Each task issues ``WHERE partition_column`` in its stride of
    ``[lower_bound, upper_bound)``; the bounds only shape the strides and never
    filter rows, so the first and last stride are open-ended.
    """
    return spark.read.jdbc(
        url=url,
        table=table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=dict(properties or {}),
    )
