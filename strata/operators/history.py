"""Versioned records: current state, merges of change feeds, time travel and type-2 history."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.stats import null_safe_join
from strata.functions.values import parse_date_text

VERSION_ORDER = ("updated_at", "landed_at", "landed_file")
DELIVERY_COLUMNS = ("landed_file", "landed_at")


def latest_per_key(
    df: DataFrame,
    key: str = "employee_id",
    order: Sequence[str] = VERSION_ORDER,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the row greatest by ``order`` (then by its other values).

    ``columns`` names what is needed besides the key and the order; nothing else
    is read, and rows tied on the whole order are told apart by these alone.

    Computed as ``max(struct(order..., rest...))`` per key, an aggregate with a
    map-side partial step, so copies and long histories of one key are reduced
    before the shuffle and never gathered whole into one task.
    """
    if columns is not None:
        df = df.select(key, *order, *columns)
    rest = [c for c in df.columns if c != key and c not in order]
    picked = df.groupBy(key).agg(F.max(F.struct(*order, *rest)).alias("_latest"))
    return picked.select(key, *[F.col(f"_latest.{c}").alias(c) for c in [*order, *rest]]).select(*df.columns)


def employed_now(df: DataFrame, key: str = "employee_id", changed_at: str = "updated_at", active: str = "is_active") -> DataFrame:
    """Keys of which no row with the latest change time says that the person has left."""
    left = F.coalesce(~F.col(active), F.lit(False))
    return df.groupBy(key).agg(F.max(F.struct(changed_at, left.alias("left"))).alias("last")).where("not last.left").select(key)


def current_with_hire_date(
    df: DataFrame,
    key: str = "employee_id",
    order: Sequence[str] = ("updated_at", "landed_at", "landed_file"),
    hire_date: str = "hire_date",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Current record per key plus ``first_hire_date``, the earliest parsable hire date of any version.

    ``columns`` limits what is read as in :func:`latest_per_key`.
    """
    kept = df.columns if columns is None else [key, *order, *columns]
    rest = [c for c in kept if c != key and c not in order]
    picked = df.groupBy(key).agg(
        F.max(F.struct(*order, *rest)).alias("_latest"),
        F.min(parse_date_text(hire_date)).alias("first_hire_date"),
    )
    return picked.select(
        key, *[F.col(f"_latest.{c}").alias(c) for c in [*order, *rest]], "first_hire_date"
    ).select(*kept, "first_hire_date")


def upsert_latest(
    target: DataFrame, changes: DataFrame, key: str = "employee_id", order: Sequence[str] = VERSION_ORDER
) -> DataFrame:
    """Merge a change batch into a current-state table: the latest version per key wins.

    Idempotent, order-independent and never deletes: re-merging a batch, or one
    whose versions are all older, returns the same table. Only keys present in
    the batch are re-aggregated; the other rows pass through an anti-join on the
    batch's keys, so a small batch does not shuffle a large table.
    """
    changes = changes.select(*target.columns)
    keys = changes.select(key).distinct()
    untouched = null_safe_join(target, keys, [key], "left_anti")
    touched = null_safe_join(target, keys, [key], "left_semi")
    return untouched.unionByName(latest_per_key(touched.unionByName(changes), key, order))


def snapshot_as_of(
    df: DataFrame, as_of: dt.datetime, key: str = "employee_id", arrival: str = "landed_at"
) -> DataFrame:
    """The table as it stood at ``as_of``: only rows that had arrived by then, latest per key."""
    return latest_per_key(df.where(F.col(arrival) <= F.lit(as_of)), key)


def version_history(
    df: DataFrame,
    key: str = "employee_id",
    changed_at: str = "updated_at",
    delivery: Sequence[str] = DELIVERY_COLUMNS,
    arrival: str = "landed_at",
) -> DataFrame:
    """Type-2 history: distinct record versions numbered per key with validity intervals.

    Copies and redeliveries of a record collapse first (a partial aggregate keeps
    the earliest arrival), so the per-key window only sees true versions.
    """
    record = [c for c in df.columns if c not in delivery]
    versions = df.groupBy(*record).agg(F.min(arrival).alias("first_landed_at"))
    tie = [c for c in record if c not in (key, changed_at)]
    w = Window.partitionBy(key).orderBy(
        F.col(changed_at), F.col("first_landed_at"), *[F.asc_nulls_first(c) for c in tie]
    )
    numbered = versions.withColumns(
        {
            "version_no": F.row_number().over(w).cast("int"),
            "valid_to": F.lead(changed_at).over(w),
        }
    )
    body = [c for c in record if c not in (key, changed_at)]
    return numbered.select(
        key,
        "version_no",
        *body,
        F.col(changed_at).alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "first_landed_at",
    )


def join_as_of(records: DataFrame, versions: DataFrame, key: str, at: str, changed_at: str, output: str = "as_of") -> DataFrame:
    """Add to each record the versions of its key that were valid at the record's own instant ``at``.

    ``output`` is an array of the other columns of ``versions``: all distinct versions that share the latest
    ``changed_at`` not after ``at``; null when the key had none yet. Both sides are sorted together once per key, so
    no record is paired with the versions it does not meet. Copies of a version collapse before the shuffle.
    """
    body = [c for c in versions.columns if c not in (key, changed_at)]
    states = versions.groupBy(key, changed_at).agg(F.collect_set(F.struct(*body)).alias(output))
    record = F.struct(*[c for c in records.columns if c != key])
    events = records.select(key, F.col(at).alias("_at"), record.alias("_record")).unionByName(
        states.select(key, F.col(changed_at).alias("_at"), output), allowMissingColumns=True
    )
    so_far = Window.partitionBy(key).orderBy("_at", F.col("_record").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    met = events.withColumn(output, F.last(output, ignorenulls=True).over(so_far)).where("_record is not null")
    return met.select(key, "_record.*", output)
