"""Data-quality rules: schema, row counts, uniqueness, nulls, ranges, foreign keys, validation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.stats import null_safe_join
from strata.functions.values import is_missing


def schema_report(spark: SparkSession, df: DataFrame, expected: T.StructType) -> DataFrame:
    """One row per expected or actual column: ok, mistyped, missing or extra.

    Names compare exactly (case matters). Only schemas are read, no rows.
    """
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    rows = []
    for f in expected.fields:
        exp = f.dataType.simpleString()
        act = actual.get(f.name)
        status = "missing" if act is None else ("ok" if act == exp else "mistyped")
        rows.append((f.name, exp, act, status))
    names = {f.name for f in expected.fields}
    rows += [(c, None, t, "extra") for c, t in actual.items() if c not in names]
    return spark.createDataFrame(
        rows, "column_name string, expected_type string, actual_type string, status string"
    )


def conform_to_schema(df: DataFrame, expected: T.StructType) -> DataFrame:
    """Expected columns in order: present ones cast (a failed cast gives null), missing ones null."""
    cols = []
    for f in expected.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def _metric_rows(*named: tuple[str, DataFrame]) -> DataFrame:
    """Union one-row count frames tagged by name."""
    frames = [df.select(F.lit(name).alias("_m"), F.col("_v")) for name, df in named]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def row_count_check(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row comparing two row counts; passed when a step neither lost nor added rows."""
    counts = _metric_rows(
        ("in", before.agg(F.count(F.lit(1)).alias("_v"))),
        ("out", after.agg(F.count(F.lit(1)).alias("_v"))),
    )
    agg = counts.agg(
        F.max(F.when(F.col("_m") == "in", F.col("_v"))).alias("input_rows"),
        F.max(F.when(F.col("_m") == "out", F.col("_v"))).alias("output_rows"),
    )
    return agg.withColumn("passed", F.col("input_rows") == F.col("output_rows"))


def copy_groups(df: DataFrame, count_name: str = "_copies") -> DataFrame:
    """Distinct rows with how many times each occurs (nulls equal, NaN equal)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_name))


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, with occurrences and distinct rows among them.

    Copies collapse in a partial aggregate before the key aggregate, so a value
    repeated by a third of the input costs one row after the map side.
    """
    per_key = copy_groups(df).groupBy(*keys).agg(
        F.sum("_copies").alias("occurrences"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_key.where(F.col("occurrences") > 1).select(*keys, "occurrences", "distinct_rows")


def null_report(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Per column: rows, nulls, NaNs (floating columns) and whether a required column passes.

    All columns are counted by one aggregate, then unpivoted.
    """
    floats = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"__n{i}"))
        nan = F.count_if(F.isnan(c)) if c in floats else F.lit(0).cast("bigint")
        aggs.append(nan.alias(f"__x{i}"))
    wide = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"__n{i}").alias("nulls"),
            F.col(f"__x{i}").cast("bigint").alias("nans"),
            F.lit(c in required).alias("required"),
        )
        for i, c in enumerate(df.columns)
    ]
    long = wide.select(F.col("__rows").alias("rows"), F.explode(F.array(*entries)).alias("e"))
    return long.select(
        F.col("e.column_name").alias("column_name"),
        "rows",
        F.col("e.nulls").alias("nulls"),
        F.col("e.nans").alias("nans"),
        F.col("e.required").alias("required"),
        (~F.col("e.required") | ((F.col("e.nulls") + F.col("e.nans")) == 0)).alias("passed"),
    )


@dataclass(frozen=True)
class RangeRule:
    """Inclusive bounds for one column of one table; None leaves a side open."""

    table_name: str
    column_name: str
    lower: float | None
    upper: float | None


def outside(c: Column, lower: float | None, upper: float | None) -> Column:
    """True when a present value lies outside the bounds; NaN is outside, null is not."""
    bad = F.isnan(c)
    if lower is not None:
        bad = bad | (c < lower)
    if upper is not None:
        bad = bad | (c > upper)
    return c.isNotNull() & bad


def range_report(tables: dict[str, DataFrame], rules: Sequence[RangeRule]) -> DataFrame:
    """One row per rule: bounds, table rows, rows outside and whether it passed."""
    frames = []
    for r in rules:
        df = tables[r.table_name]
        frames.append(
            df.agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(outside(F.col(r.column_name), r.lower, r.upper)).alias("violations"),
            ).select(
                F.lit(r.table_name).alias("table_name"),
                F.lit(r.column_name).alias("column_name"),
                F.lit(r.lower).cast("double").alias("lower_bound"),
                F.lit(r.upper).cast("double").alias("upper_bound"),
                "rows",
                "violations",
                (F.col("violations") == 0).alias("passed"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


@dataclass(frozen=True)
class ForeignKey:
    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


def foreign_key_violations(tables: dict[str, DataFrame], keys: Sequence[ForeignKey]) -> DataFrame:
    """Non-null child key values with no parent row, with the child rows holding each.

    Child values are counted by a partial aggregate first, then anti-joined to the
    distinct parent keys, so both sides are shuffled once on the key.
    """
    frames = []
    for fk in keys:
        child = (
            tables[fk.child_table]
            .where(F.col(fk.child_column).isNotNull())
            .groupBy(F.col(fk.child_column).cast("bigint").alias("key_value"))
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        parent = tables[fk.parent_table].select(F.col(fk.parent_column).cast("bigint").alias("key_value")).distinct()
        orphans = child.join(parent, "key_value", "left_anti")
        frames.append(
            orphans.select(
                F.lit(fk.child_table).alias("child_table"),
                F.lit(fk.child_column).alias("child_column"),
                "key_value",
                "rows",
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


#: Copies of one row that a task makes from their count at a time.
COPIES_PER_TASK = 100_000


@dataclass(frozen=True)
class Validation:
    """What ``validate`` returns.

    ``flagged`` is every row with ``failed_rules`` and one boolean column per rule
    (``_f0``, ``_f1``...); ``report``, ``accepted`` and ``quarantined`` derive from
    it. Materialize ``flagged`` once (``report_from`` and ``split`` work on the
    stored copy) so the rules run over the batch a single time.
    """

    flagged: DataFrame
    rules: list[tuple[str, str]]
    columns: list[str]

    @property
    def report(self) -> DataFrame:
        return report_from(self.flagged, self.rules)

    @property
    def accepted(self) -> DataFrame:
        return self.flagged.where(F.size("failed_rules") == 0).select(*self.columns)

    @property
    def quarantined(self) -> DataFrame:
        return self.flagged.where(F.size("failed_rules") > 0).select(*self.columns, "failed_rules")


def report_from(flagged: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per rule with its violation count, from flagged rows."""
    counts = flagged.agg(*[F.count_if(F.col(f"_f{i}")).alias(f"_v{i}") for i in range(len(rules))])
    entries = [
        F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("column_name"), F.col(f"_v{i}").alias("violations"))
        for i, (rule, c) in enumerate(rules)
    ]
    return counts.select(F.explode(F.array(*entries)).alias("r")).select(
        "r.rule", "r.column_name", "r.violations", (F.col("r.violations") == 0).alias("passed")
    )


def validate(
    df: DataFrame,
    not_null: Sequence[str],
    ranges: Sequence[tuple[str, float | None, float | None]],
    unique: Sequence[str],
) -> Validation:
    """Run every rule on a batch and split it into accepted and quarantined rows.

    not_null fails on null (and NaN); a range fails on a present value outside its
    inclusive bounds (null and NaN pass); unique fails for every row whose key
    occurs more than once. Of a group of exact copies one row is accepted when it
    fails nothing else and the other copies are quarantined; rows sharing a key
    but differing elsewhere are all quarantined. Quarantined rows carry
    ``failed_rules``. Copies are counted per distinct row and numbered again from
    that count, so the split depends on the rows alone, not on how they are
    partitioned. Large groups are numbered in runs of ``COPIES_PER_TASK``, which are
    spread over tasks before the copies are made again.
    """
    cols = df.columns
    copies = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    keys = copies.groupBy(*unique).agg(F.sum("_copies").alias("_occurrences"), F.count(F.lit(1)).alias("_distinct"))
    flagged = null_safe_join(copies, keys, list(unique), "left")
    few = flagged.where(F.col("_copies") <= COPIES_PER_TASK).withColumn("_first", F.lit(1).cast("long"))
    many = flagged.where(F.col("_copies") > COPIES_PER_TASK).withColumn("_first", F.explode(F.sequence(F.lit(1).cast("long"), "_copies", F.lit(COPIES_PER_TASK).cast("long"))))
    flagged = few.unionByName(many.repartition("_first", *unique))
    last = F.least("_copies", F.col("_first") + (COPIES_PER_TASK - 1))
    flagged = flagged.withColumn("_copy", F.explode(F.sequence("_first", last)))

    unique_name = ",".join(unique)
    checks: list[tuple[str, str, Column]] = []
    for c in not_null:
        miss = is_missing(c) if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)) else F.col(c).isNull()
        checks.append(("not_null", c, miss))
    for c, lo, hi in ranges:
        checks.append(("range", c, ~F.isnan(c) & outside(F.col(c), lo, hi)))
    key_repeated = F.col("_occurrences") > 1
    checks.append(("unique", unique_name, key_repeated))

    fail_cols = {f"_f{i}": cond for i, (_, _, cond) in enumerate(checks)}
    flagged = flagged.withColumns({k: F.coalesce(v, F.lit(False)) for k, v in fail_cols.items()})
    labels = [
        F.when(F.col(f"_f{i}"), F.lit(f"{rule}:{c}")) for i, (rule, c, _) in enumerate(checks[:-1])
    ]
    key_conflict = F.col("_distinct") > 1
    later_copy = F.col("_copy") > 1
    labels.append(F.when(key_conflict | later_copy, F.lit(f"unique:{unique_name}")))
    flagged = flagged.withColumn("failed_rules", F.filter(F.array(*labels), lambda x: x.isNotNull()))

    keep = [*cols, "failed_rules", *fail_cols]
    return Validation(flagged.select(*keep), [(rule, c) for rule, c, _ in checks], cols)

