"""Layer-table maintenance: partitioned loads with an audit trail, schema evolution,
and incremental file loads with a ledger."""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.values import utc_date
from strata.operators.cleaning import ingest_metadata, normalize_column_names


def load_by_landing_date(df: DataFrame, path: str, arrival: str = "landed_at") -> None:
    """Write rows partitioned by the UTC date they landed, replacing only the dates written.

    Dynamic partition overwrite makes a reload of a date idempotent and leaves
    every other date's partition untouched. Rows are range-partitioned by
    (date, arrival time) first, so each writing task covers a run of consecutive
    dates (few files per date) and a date holding a large share of rows is still
    split across tasks by time.
    """
    (
        df.withColumn("landing_date", utc_date(arrival))
        .repartitionByRange("landing_date", arrival)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("landing_date")
        .parquet(path)
    )


def landing_audit(bronze: DataFrame, key: str = "employee_id") -> DataFrame:
    """Rows, distinct keys and first/last arrival per landing date and landed file."""
    return bronze.groupBy("landing_date", "landed_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(key).alias("employees"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )


def append_evolving(df: DataFrame, path: str) -> None:
    """Append a batch whose schema may add columns; existing files are never rewritten.

    Readers merge the file schemas (``mergeSchema``), so older rows read null in
    the new columns.
    """
    df.write.mode("append").parquet(path)


def read_evolved(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.option("mergeSchema", True).parquet(path)
    return df.select(*columns) if columns else df


LEDGER_SCHEMA = "run_id string, source_file string, rows bigint, loaded_at timestamp"


class IncrementalLoader:
    """Append newly landed files to bronze at most once, across reruns and restarts.

    Each run writes its rows under ``bronze/_run=<id>`` and then appends the
    files it loaded to a ledger; the ledger append is the commit. Files already in
    the ledger are skipped, and bronze is read through the ledger, so a run that
    stopped before its commit leaves nothing visible and is simply redone.
    """

    def __init__(self, spark: SparkSession, bronze_path: str, ledger_path: str) -> None:
        self.spark = spark
        self.bronze_path = bronze_path.rstrip("/")
        self.ledger_path = ledger_path.rstrip("/")

    def ledger(self) -> DataFrame:
        try:
            return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger_path)
        except AnalysisException:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)

    def load(self, landing: DataFrame, run_ts: dt.datetime) -> int:
        """Load the files of ``landing`` (a file-source DataFrame) not loaded before.

        The file listing is compared with the ledger first, so files already loaded are
        never opened, and without new files nothing is read or written. The new rows are written once; the ledger entries (one per file) are then
        counted from the written run folder, so the landing files are read a
        single time. Returns the number of rows appended.
        """
        run_id = f"{run_ts.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
        listed = self.spark.createDataFrame([(f,) for f in landing.inputFiles()], "source_file string")
        new = [r.source_file for r in listed.join(self.ledger(), "source_file", "left_anti").collect()]
        if not new:
            return 0
        # File metadata writes a path without a host as scheme:/path; a filter on it keeps Spark from opening other files.
        paths = [re.sub(r"^([^:/]+):///", r"\1:/", f) for f in new]
        fresh = normalize_column_names(ingest_metadata(landing.where(F.col("_metadata.file_path").isin(paths)), run_ts))
        run_path = f"{self.bronze_path}/_run={run_id}"
        fresh.write.mode("errorifexists").parquet(run_path)
        entries = (
            self.spark.read.parquet(run_path)
            .groupBy(F.col("_source_file").alias("source_file"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(run_id).alias("run_id"), "source_file", "rows", F.lit(run_ts).cast("timestamp").alias("loaded_at"))
        )
        entries.write.mode("append").parquet(self.ledger_path)
        appended = self.ledger().where(F.col("run_id") == run_id).agg(F.sum("rows")).first()[0]
        return int(appended or 0)

    def read(self, schema: T.StructType | None = None) -> DataFrame:
        """Bronze rows of committed runs only."""
        committed = self.ledger().select(F.col("run_id").alias("_run")).distinct()
        try:
            reader = self.spark.read
            if schema is not None:
                reader = reader.schema(T.StructType([*schema.fields, T.StructField("_run", T.StringType())]))
            bronze = reader.parquet(self.bronze_path)
        except AnalysisException:
            return self.spark.createDataFrame([], schema) if schema is not None else None
        return bronze.join(committed, "_run", "left_semi").drop("_run")
