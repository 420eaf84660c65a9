"""File readers. Every reader is lazy; Spark prunes columns and pushes filters into the scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(data_dir: str, name: str) -> str:
    """The Parquet file of a named table under a data folder (URIs are joined as strings)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a named Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    header: bool = True,
    delimiter: str = ",",
    multiline: bool = False,
) -> DataFrame:
    """Read delimited text with a header line.

    Without a schema the types are inferred from the values (one extra pass).
    With a schema the columns are applied by position; a field that does not parse
    as its type becomes null and the rest of the row is kept. White space inside
    values is kept. With ``multiline``, quoted values may hold line breaks; each file is then read by one task.
    """
    reader = spark.read.options(
        header=header,
        sep=delimiter,
        mode="PERMISSIVE",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        nanValue="NaN",
        multiLine=multiline,
    )
    if schema is not None:
        return reader.schema(schema).option("enforceSchema", True).csv(path)
    return reader.option("inferSchema", True).csv(path)


def read_json(
    spark: SparkSession, path: str, schema: T.StructType | str | None = None, multiline: bool = False
) -> DataFrame:
    """Read JSON: one record per line, or one document or array per file with ``multiline``.

    Multi-line files cannot be split, so each is read by one task.
    """
    reader = spark.read.option("multiLine", multiline)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read a Parquet file or folder as typed rows."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_table_path(spark: SparkSession, path: str, fmt: str = "parquet", merge_schema: bool = False) -> DataFrame:
    """Read the current state of a stored table from its full path, ignoring any input root."""
    return spark.read.format(fmt).option("mergeSchema", merge_schema).load(path)
