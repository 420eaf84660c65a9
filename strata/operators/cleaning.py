"""Cleaning operators: names, lineage, deduplication, null handling, typing, labels, masking."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import text as tx
from strata.functions.stats import linear_quantiles, lower_medians, null_safe_join, overall_linear_quantile
from strata.functions.values import is_missing, parse_date_text, text_to_double

LINEAGE_COLUMNS = ("_ingestion_timestamp", "_source_file", "_ingestion_date")
NA_TOKEN = "N/A"


def normalize_name(name: str) -> str:
    """Trim, lower-case, and turn each space or hyphen into '_' (runs kept)."""
    return name.strip().lower().replace(" ", "_").replace("-", "_")


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column to its normalized name in one projection.

    Two columns that normalize to the same name raise ``ValueError`` naming both.
    """
    seen: dict[str, str] = {}
    for c in df.columns:
        n = normalize_name(c)
        if n in seen:
            raise ValueError(f"columns {seen[n]!r} and {c!r} both normalize to {n!r}")
        seen[n] = c
    return df.toDF(*[normalize_name(c) for c in df.columns])


def ingest_metadata(df: DataFrame, run_ts: dt.datetime, source_file: str | None = None) -> DataFrame:
    """Append ingestion lineage: the run instant, the source file URI and the run date.

    The file URI is that of the file the scan task is reading, so this must be
    applied to a file-source DataFrame before joins or aggregates; rows not read
    from a file get ``source_file`` if given, else an empty string.
    """
    ts = F.lit(run_ts).cast("timestamp")
    src = F.lit(source_file) if source_file is not None else F.input_file_name()
    return df.withColumns(
        {
            "_ingestion_timestamp": ts,
            "_source_file": src,
            "_ingestion_date": F.to_date(ts),
        }
    )


def dedup_rows(df: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Drop rows equal in every column (nulls equal, NaN equal).

    With ``ignore``, rows equal outside those columns are one row, keeping the least
    values of the ignored columns (for lineage, the earliest delivery).
    """
    if not ignore:
        return df.distinct()
    keep = [c for c in df.columns if c not in ignore]
    agg = df.groupBy(*keep).agg(F.min(F.struct(*ignore)).alias("_first"))
    return agg.select(*keep, "_first.*").select(*df.columns)


def numeric_impute_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """INT and DOUBLE columns, the ones median imputation fills."""
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, (T.IntegerType, T.DoubleType)) and f.name not in exclude
    ]


def impute_median(
    df: DataFrame, columns: Sequence[str] | None = None, exclude: Sequence[str] = ()
) -> DataFrame:
    """Fill null and NaN with each column's lower median over its present values.

    The median is always an observed value, cast back to the column's type; a
    column without present values stays as it is. The medians are computed once,
    by one distributed job, and enter the plan as literals so every later action
    sees the same fill.
    """
    cols = list(columns) if columns is not None else numeric_impute_columns(df, exclude)
    medians = lower_medians(df, cols)
    types = {f.name: f.dataType for f in df.schema.fields}
    fills = {}
    for c, m in medians.items():
        if m is None:
            continue
        fill = F.lit(m).cast(types[c])
        if isinstance(types[c], (T.DoubleType, T.FloatType)):
            fills[c] = F.when(is_missing(c), fill).otherwise(F.col(c))
        else:
            fills[c] = F.coalesce(F.col(c), fill)
    return df.withColumns(fills) if fills else df


def fill_null_strings(df: DataFrame, token: str = NA_TOKEN) -> DataFrame:
    """Replace null in every string column with ``token``; empty strings stay."""
    return df.na.fill(token)


def fill_constant(df: DataFrame, column: str, value: float) -> DataFrame:
    """Replace null and NaN in one column with a constant."""
    return df.withColumn(column, F.when(is_missing(column), F.lit(value)).otherwise(F.col(column)))


def coerce_date(df: DataFrame, column: str) -> DataFrame:
    """Turn a text date column into DATE; unparsable text becomes null, never an error."""
    return df.withColumn(column, parse_date_text(column))


def coerce_double(df: DataFrame, column: str) -> DataFrame:
    """Turn a column into DOUBLE; text that is not a number becomes null."""
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.StringType):
        return df.withColumn(column, text_to_double(column))
    return df.withColumn(column, F.col(column).try_cast("double"))


def normalize_labels(df: DataFrame, column: str, output: str | None = None) -> DataFrame:
    """Collapse white space, trim and title-case a label column (null stays null)."""
    return df.withColumn(output or column, tx.title_label(column))


def impute_group_median(
    df: DataFrame, value: str, group: str, buckets: int = 64
) -> DataFrame:
    """Fill null and NaN ``value`` with the median of its group, else the overall median.

    Medians interpolate between the two middle values. Both are exact and computed
    with value-range buckets, so a hot group is still sorted by many tasks.
    """
    per_group = linear_quantiles(df, value, [group], {"_group_median": 0.5}, buckets).drop("_rows")
    overall = overall_linear_quantile(df, value, 0.5, buckets)
    filled = null_safe_join(df, per_group, [group], "left")
    fill = F.coalesce(F.col("_group_median"), F.lit(overall).cast("double"))
    return filled.withColumn(
        value, F.when(is_missing(value), fill).otherwise(F.col(value))
    ).select(*df.columns)


def mask_pii(
    df: DataFrame,
    email: str | None = "email",
    name: str | None = "name",
    salary: str | None = "salary",
    salt: str = "hr-2024",
    salary_step: float = 10000.0,
) -> DataFrame:
    """Mask personal columns by policy.

    The e-mail becomes a salted SHA-256 of its trimmed lower-case form, so joins on
    it still work; the name keeps each word's first character; the salary is
    rounded down to a multiple of ``salary_step``.
    """
    out = {}
    if email:
        out[email] = tx.salted_email_hash(email, salt)
    if name:
        out[name] = tx.mask_words(name)
    if salary:
        s = F.col(salary)
        out[salary] = F.when(is_missing(s), s).otherwise(
            (F.floor(s / F.lit(salary_step)) * F.lit(salary_step)).cast("double")
        )
    return df.withColumns(out)


def standardize_keys(
    df: DataFrame, id_column: str, label_column: str, prefix: str = "E", width: int = 12
) -> DataFrame:
    """Add zero-padded id keys and upper-case, underscore-joined label keys."""
    return df.withColumns(
        {
            "employee_key": tx.padded_id_key(prefix, id_column, width),
            "department_key": tx.business_key(label_column),
        }
    )


def redact_text(df: DataFrame, column: str, output: str, count_column: str) -> DataFrame:
    """Replace e-mail addresses, CPF numbers and phone numbers from left to right; count the replacements."""
    c = F.col(column)
    kinds = {"[EMAIL]": tx.EMAIL_PATTERN, "[CPF]": tx.CPF_PATTERN, "[PHONE]": tx.PHONE_PATTERN}
    either = "|".join(f"(?:{p})" for p in kinds.values())
    found = F.regexp_extract_all(c, F.lit(either), F.lit(0))

    def label(match: Column) -> Column:
        return F.coalesce(*[F.when(match.rlike(f"^(?:{p})$"), F.lit(name)) for name, p in kinds.items()])

    # One more part of plain text than matches: the last one gets no label.
    pieces = F.zip_with(F.split(c, either, -1), F.transform(found, label), lambda text, name: F.concat(text, F.coalesce(name, F.lit(""))))
    return df.withColumns({output: F.array_join(pieces, ""), count_column: F.coalesce(F.size(F.when(c.isNotNull(), found)), F.lit(0)).cast("int")})
