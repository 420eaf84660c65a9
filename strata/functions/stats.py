"""Exact and approximate order statistics that stay parallel when one group is huge.

Exact medians and ranks need the values of a group in order. A window partitioned
by the group alone would put a hot department (a tenth of all rows, say) in one
task. Instead the values are first reduced to distinct ``(group, value, count)``
rows by a partial aggregate, then cut into value-range buckets using an
approximate quantile sketch of each group, and only a bucket is sorted by one
task. Per-bucket totals (a few rows per group) give each bucket its offset, so
every distinct value gets an exact rank and cumulative row count. Quantiles need
only the bucket that holds their target rank, so only that bucket is sorted.
The sketch only balances the buckets: results are exact whatever its error.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.values import is_missing

DEFAULT_BUCKETS = 16
# The sketch only balances buckets; results are exact whatever its error.
SKETCH_ACCURACY = 500


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null; the keys appear once, from the left."""
    if not keys:
        raise ValueError("null_safe_join needs at least one key")
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys]
    out = left.join(renamed, on=cond, how=how)
    if how in ("left_semi", "left_anti"):
        return out
    if how in ("full", "full_outer", "outer", "right", "right_outer"):
        for k in keys:
            out = out.withColumn(k, F.coalesce(F.col(k), F.col(f"__r_{k}")))
    return out.drop(*[f"__r_{k}" for k in keys])


def _bucketed_counts(df: DataFrame, value: str, g: list[str], buckets: int) -> DataFrame:
    """Distinct ``(groups, value)`` with row counts ``_n`` and value-range bucket ``_b``."""
    counts = df.where(~is_missing(value)).groupBy(*g, value).agg(F.count(F.lit(1)).alias("_n"))
    qs = [i / buckets for i in range(1, buckets)]
    splits = counts.groupBy(*g).agg(F.percentile_approx(value, qs, SKETCH_ACCURACY).alias("_splits"))
    return (
        null_safe_join(counts, splits, g)
        .withColumn("_b", bucket_of(F.col(value), F.col("_splits"), buckets - 1))
        .drop("_splits")
    )


def _bucket_offsets(bucketed: DataFrame, g: list[str]) -> DataFrame:
    """Per ``(groups, bucket)``: distinct values and rows before it, and the group totals."""
    per_bucket = bucketed.groupBy(*g, "_b").agg(F.count(F.lit(1)).alias("_bd"), F.sum("_n").alias("_bn"))
    by_group = Window.partitionBy(*g)
    before = by_group.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    return per_bucket.select(
        *g,
        "_b",
        "_bn",
        F.coalesce(F.sum("_bd").over(before), F.lit(0)).alias("_d0"),
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_n0"),
        F.sum("_bd").over(by_group).alias("_distinct"),
        F.sum("_bn").over(by_group).alias("_rows"),
    )


def value_positions(
    df: DataFrame,
    value: str,
    groups: Sequence[str],
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Rank every distinct present value within its group.

    Returns one row per ``(groups..., value)`` with
    ``_n`` rows holding the value, ``_pos`` its 1-based dense position in ascending
    order, ``_cum`` the rows up to and including it, and the group totals
    ``_distinct`` and ``_rows``. Null and NaN values are left out.
    """
    g = list(groups)
    if not g:
        raise ValueError("value_positions needs a group column; unpivot or add one")
    bucketed = _bucketed_counts(df, value, g, buckets)
    offsets = _bucket_offsets(bucketed, g).drop("_bn")
    in_bucket = Window.partitionBy(*g, "_b").orderBy(value)
    return (
        null_safe_join(bucketed, offsets, g + ["_b"])
        .withColumn("_pos", F.col("_d0") + F.row_number().over(in_bucket))
        .withColumn(
            "_cum",
            F.col("_n0") + F.sum("_n").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .drop("_d0", "_n0", "_b")
    )


def rank_among(value: Column, splits: Sequence[Column]) -> Column:
    """How many of the ascending ``splits`` lie strictly below ``value``.

    A binary search written as nested CASE expressions: each row makes about
    log2(len(splits)) comparisons, and whole-stage codegen compiles it to
    plain branches.
    """

    def search(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(value > splits[mid], search(mid + 1, hi)).otherwise(search(lo, mid))

    return search(0, len(splits))


def bucket_of(value: Column, splits: Column, n_splits: int) -> Column:
    """How many of the ``n_splits`` sorted split points in an array column lie below ``value``."""
    return rank_among(value, [splits[i] for i in range(n_splits)])


RankFn = Callable[[Column], Column]


def lower_median_rank(n: Column) -> Column:
    """Rank of the lower middle value of n sorted values: 2 for 1, 2, 3, 4."""
    return F.floor((n + 1) / 2)


def order_statistics(
    df: DataFrame,
    value: str,
    groups: Sequence[str],
    ranks: dict[str, RankFn],
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Per group, the value at each 1-based row rank given as a function of the count.

    Per-bucket totals (a few rows per group) locate the bucket holding each
    target rank, and only those buckets are sorted. Returns
    ``groups..., _rows`` and one column per entry of ``ranks``.
    """
    g = list(groups)
    if not g:
        raise ValueError("order_statistics needs a group column; unpivot or add one")
    bucketed = _bucketed_counts(df, value, g, buckets)
    offsets = _bucket_offsets(bucketed, g)
    n = F.col("_rows")
    targets = offsets.withColumns({f"_k_{name}": fn(n) for name, fn in ranks.items()})
    holds_target = None
    for name in ranks:
        k = F.col(f"_k_{name}")
        here = (F.col("_n0") < k) & (k <= F.col("_n0") + F.col("_bn"))
        holds_target = here if holds_target is None else holds_target | here
    wanted = targets.where(holds_target).drop("_bn", "_d0", "_distinct")
    in_bucket = Window.partitionBy(*g, "_b").orderBy(value)
    ranked = null_safe_join(bucketed, wanted, g + ["_b"]).withColumn(
        "_cum", F.col("_n0") + F.sum("_n").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0))
    )

    def holds(k: Column) -> Column:
        return (F.col("_cum") - F.col("_n") < k) & (k <= F.col("_cum"))

    aggs = [F.max(F.when(holds(F.col(f"_k_{name}")), F.col(value))).alias(name) for name in ranks]
    return ranked.groupBy(*g).agg(F.max("_rows").alias("_rows"), *aggs)


def _fraction(p: float) -> Fraction:
    return Fraction(p).limit_denominator(1_000_000)


def linear_quantiles(
    df: DataFrame,
    value: str,
    groups: Sequence[str],
    quantiles: dict[str, float],
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Exact quantiles with linear interpolation between neighbours.

    Quantile p of n sorted values is the value at 0-based position p * (n - 1),
    interpolated between the two values around it; p = 0.5 is the usual median.
    Returns ``groups..., _rows`` and one double column per quantile.
    """
    ranks: dict[str, RankFn] = {}
    for name, p in quantiles.items():
        f = _fraction(p)
        ranks[f"{name}__lo"] = lambda n, f=f: F.floor((n - 1) * f.numerator / f.denominator) + 1
        ranks[f"{name}__hi"] = lambda n, f=f: F.ceil((n - 1) * f.numerator / f.denominator) + 1
    stats = order_statistics(df, value, groups, ranks, buckets)
    cols = [*groups, "_rows"]
    out = stats
    for name, p in quantiles.items():
        f = _fraction(p)
        scaled = (F.col("_rows") - 1) * F.lit(f.numerator)
        frac = (scaled % F.lit(f.denominator)) / F.lit(float(f.denominator))
        lo = F.col(f"{name}__lo").cast("double")
        hi = F.col(f"{name}__hi").cast("double")
        out = out.withColumn(name, F.when(frac == 0, lo).otherwise(lo + frac * (hi - lo)))
        cols.append(name)
    return out.select(*cols)


def by_column(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot columns into ``(_column, _value)`` rows, values as double.

    The column name comes out of a generator, so joins on it stay hash joins
    (a literal group column would be folded into a nested-loop join).
    """
    return df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("_column"), F.col(c).cast("double").alias("_value"))
                    for c in columns
                ]
            )
        ).alias("_kv")
    ).select("_kv._column", "_kv._value")


def lower_medians(df: DataFrame, columns: Sequence[str], buckets: int = DEFAULT_BUCKETS) -> dict[str, object]:
    """Lower median of each column over its present values, in one distributed pass.

    The columns are unpivoted into ``(column, value)`` so one job ranks them all;
    only one number per column returns to the Python driver.
    """
    if not columns:
        return {}
    long = by_column(df, columns)
    stats = order_statistics(long, "_value", ["_column"], {"_median": lower_median_rank}, buckets)
    found = {r["_column"]: r["_median"] for r in stats.collect()}
    return {c: found.get(c) for c in columns}


def overall_linear_quantile(df: DataFrame, value: str, p: float, buckets: int = DEFAULT_BUCKETS) -> float | None:
    """Exact linear-interpolation quantile of one column over all rows, as a number."""
    rows = linear_quantiles(by_column(df, [value]), "_value", ["_column"], {"_q": p}, buckets).collect()
    return rows[0]["_q"] if rows else None
