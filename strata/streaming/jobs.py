"""Streaming ingestion and aggregation, exactly once across stops and restarts.

Sources are file streams over a landing folder (files are taken oldest first).
Bronze uses the file sink, whose commit log makes it exactly once. The other jobs
write each micro-batch through ``foreachBatch`` into a partition named by the batch
id with dynamic overwrite, so a batch replayed after a failure replaces its own
output instead of adding to it. What they must remember lies in these tables, of
which a batch reads only the partitions it touches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.stats import null_safe_join
from strata.functions.values import is_missing, parse_date_text, utc_date
from strata.operators.cleaning import normalize_column_names
from strata.operators.history import DELIVERY_COLUMNS

BATCH_COLUMN = "_batch"
RECORD_KEY = "_record_key"
MONTH = "_month"
PART = "_part"
#: Parts, by a hash of the employee, of the table of known members of departments.
MEMBER_PARTS = 64


def landing_stream(
    spark: SparkSession, landing_dir: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files of a landing folder as a stream, oldest files first."""
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _run(writer, available_now: bool = True):
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def stream_bronze(stream: DataFrame, bronze_path: str, checkpoint: str) -> None:
    """Append every landed row with lineage (micro-batch time, file, date) to bronze."""
    with_lineage = normalize_column_names(stream).withColumns(
        {
            "_ingestion_timestamp": F.current_timestamp(),
            "_source_file": F.input_file_name(),
            "_ingestion_date": F.current_date(),
        }
    )
    writer = with_lineage.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", bronze_path)
    _run(writer.outputMode("append"))


def _overwrite_batch(df: DataFrame, batch_id: int, path: str, within: Sequence[str] = ()) -> None:
    """Replace the batch's own partitions, below those of ``within``; at most one file per core in each."""
    cores = max(1, df.sparkSession.sparkContext.defaultParallelism)
    (
        df.coalesce(cores)
        .withColumn(BATCH_COLUMN, F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*within, BATCH_COLUMN)
        .parquet(path)
    )


def _written(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """What earlier batches wrote to ``path``; None before the first."""
    try:
        return spark.read.parquet(path).where(F.col(BATCH_COLUMN) < batch_id)
    except AnalysisException:
        return None


def stream_silver(
    stream: DataFrame,
    departments: DataFrame,
    silver_path: str,
    checkpoint: str,
    arrival: str = "landed_at",
    date_column: str = "hire_date",
    changed_at: str = "updated_at",
) -> None:
    """Each record (all columns but delivery ones) once, with its earliest arrival, typed and enriched.

    Silver is partitioned by the month a record changed. All copies of a record share that month, so a batch finds
    records it has seen before, however long ago, by reading the keys of its own months only; the checkpoint holds no
    state. A record is written again only if an earlier copy arrives after a later one; ``read_silver`` resolves it to
    its earliest arrival, so the result does not depend on arrival order. The department lookup is a static join.
    """
    record = [c for c in stream.columns if c not in DELIVERY_COLUMNS]
    dims = departments.select(
        "department_id", F.col("name").alias("department_name"), F.col("manager").alias("department_manager")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        first = batch.groupBy(*record).agg(F.min(arrival).alias(arrival))
        month = F.coalesce(F.date_format(changed_at, "yyyyMM").cast("int"), F.lit(0))
        fresh = first.withColumns({RECORD_KEY: F.sha2(F.to_json(F.struct(*record)), 256), MONTH: month})
        known = _written(batch.sparkSession, silver_path, batch_id)
        if known is not None:
            months = [r[MONTH] for r in batch.select(month.alias(MONTH)).distinct().collect()]
            known = known.where(F.col(MONTH).isin(months)).groupBy(RECORD_KEY).agg(F.min(arrival).alias("_known"))
            fresh = fresh.join(known, RECORD_KEY, "left").where(F.col("_known").isNull() | (F.col(arrival) < F.col("_known"))).drop("_known")
        typed = fresh.withColumn(date_column, parse_date_text(date_column))
        enriched = typed.join(dims, typed["department_id"] == dims["department_id"], "left").select(
            *[typed[c] for c in typed.columns], "department_name", "department_manager"
        )
        _overwrite_batch(enriched, batch_id, silver_path, within=[MONTH])

    _run(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write))


def stream_grain_totals(
    stream: DataFrame, grain: Sequence[Column | str], aggs: Sequence[Column], path: str, checkpoint: str
) -> None:
    """Running totals per grain key; each batch writes the keys it changed."""
    totals = stream.groupBy(*grain).agg(*aggs)
    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: _overwrite_batch(batch, batch_id, path)
    )
    _run(writer)


def latest_totals(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The newest running totals per grain key from a batch-partitioned changelog."""
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in keys and c != BATCH_COLUMN]
    latest = log.groupBy(*keys).agg(F.max(F.struct(BATCH_COLUMN, *values)).alias("_l"))
    return latest.select(*keys, *[F.col(f"_l.{c}").alias(c) for c in values])


def valid(c: str) -> Column:
    return F.when(~is_missing(c), F.col(c))


#: Running totals of a department, each with the function that adds a batch to it.
_DEPARTMENT = ("department_id", "department_name")
_TOTALS = {
    "rows": F.sum, "employees": F.sum, "salary_sum": F.sum, "salary_n": F.sum, "salary_min": F.min, "salary_max": F.max,
    "score_sum": F.sum, "score_n": F.sum, "high": F.sum,
}


def add_to_metrics(batch: DataFrame, departments: DataFrame, path: str, batch_id: int) -> None:
    """Add the rows of one micro-batch to the running totals of their departments.

    Only what the batch adds is computed: its own sums, and which employees are new to a department, found in the parts
    of the member table that its employees fall into. Each batch stores the totals of all departments, a small table, so
    the newest partition is the whole result. A repeated batch replaces its own partitions.
    """
    spark = batch.sparkSession
    dims = departments.select(F.col("department_id").alias("_dim_id"), F.col("name").alias("department_name"))
    rows = batch.join(dims, F.col("department_id") == F.col("_dim_id"), "left").drop("_dim_id")
    part = F.pmod(F.xxhash64("employee_id"), F.lit(MEMBER_PARTS)).cast("int")
    members = rows.select(*_DEPARTMENT, "employee_id", part.alias(PART)).distinct()
    known = _written(spark, f"{path}/members", batch_id)
    if known is not None:
        parts = [r[0] for r in members.select(PART).distinct().collect()]
        members = null_safe_join(members, known.where(F.col(PART).isin(parts)), [*_DEPARTMENT, "employee_id"], "left_anti")
    _overwrite_batch(members.repartition(PART), batch_id, f"{path}/members", within=[PART])

    sal, sc = valid("salary"), valid("score")
    added = rows.select(
        *_DEPARTMENT, F.lit(1).alias("rows"), F.lit(0).alias("employees"), sal.try_cast("decimal(28,10)").alias("salary_sum"), sal.isNotNull().cast("int").alias("salary_n"),
        sal.alias("salary_min"), sal.alias("salary_max"), sc.try_cast("decimal(28,10)").alias("score_sum"), sc.isNotNull().cast("int").alias("score_n"), F.coalesce(sc >= 4.0, F.lit(False)).cast("int").alias("high"),
    )
    joined = spark.read.parquet(f"{path}/members").where(F.col(BATCH_COLUMN) == batch_id).select(*_DEPARTMENT, F.lit(1).alias("employees"))
    totals = lambda df: df.groupBy(*_DEPARTMENT).agg(*[add(c).cast("decimal(38,10)" if c.endswith("_sum") else "double" if add is not F.sum else "long").alias(c) for c, add in _TOTALS.items()])
    now = totals(added).unionByName(joined, allowMissingColumns=True)
    before = _written(spark, f"{path}/totals", batch_id)
    if before is not None:
        newest = before.agg(F.max(BATCH_COLUMN)).first()[0]
        now = now.unionByName(before.where(F.col(BATCH_COLUMN) == newest).drop(BATCH_COLUMN))
    _overwrite_batch(totals(now).coalesce(1), batch_id, f"{path}/totals")


def workforce_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Department metrics as of the newest micro-batch."""
    log = spark.read.parquet(f"{path}/totals")
    mean = lambda c: F.round(F.col(f"{c}_sum") / F.col(f"{c}_n"), 2).cast("double").alias(f"avg_{c}")
    return log.where(F.col(BATCH_COLUMN) == log.agg(F.max(BATCH_COLUMN)).first()[0]).select(
        *_DEPARTMENT, F.col("rows").alias("employee_rows"), "employees", F.when(F.col("salary_n") > 0, mean("salary")).alias("avg_salary"), F.round("salary_min", 2).alias("min_salary"),
        F.round("salary_max", 2).alias("max_salary"), F.when(F.col("score_n") > 0, mean("score")).alias("avg_score"), F.col("high").alias("high_performers"),
    )


def stream_workforce_metrics(stream: DataFrame, departments: DataFrame, path: str, checkpoint: str) -> None:
    """Keep the metrics of every department current over the stream, joined to static departments."""
    _run(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda batch, batch_id: add_to_metrics(batch, departments, path, batch_id)))


def stream_daily_changes(stream: DataFrame, path: str, checkpoint: str, changed_at: str = "updated_at") -> None:
    """Keep per-(UTC change day, department, employee) change counts; late rows update their day."""
    day = utc_date(changed_at).alias("day")
    stream_grain_totals(stream, [day, "department_id", "employee_id"], [F.count(F.lit(1)).alias("changes")], path, checkpoint)


def daily_changes_from_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("day", "department_id").agg(
        F.sum("changes").cast("bigint").alias("changes"), F.count(F.lit(1)).alias("employees")
    )


def read_silver(spark: SparkSession, path: str, arrival: str = "landed_at") -> DataFrame:
    """Silver as written by ``stream_silver``: one row per record with its earliest arrival."""
    rows = spark.read.parquet(path).drop(BATCH_COLUMN, MONTH)
    keys = [c for c in rows.columns if c != arrival]
    out = [c for c in rows.columns if c != RECORD_KEY]
    return rows.groupBy(*keys).agg(F.min(arrival).alias(arrival)).select(*out)


