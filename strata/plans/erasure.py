"""Erase the personal data of people who left, from every table that holds it.

Addresses inside free text are extracted and joined with those to erase, so their number does not matter. JSON bodies are
edited field by field, and unknown fields stay. A second run finds the same people and changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import EMAIL_PATTERN

ERASED = "[ERASED]"


def leavers(hr: DataFrame, before: dt.datetime) -> DataFrame:
    """``employee_id`` of those whose latest rows all say that they left, and did so before ``before``."""
    stayed = F.coalesce(F.col("is_active"), F.lit(True))
    last = hr.groupBy("employee_id").agg(F.max(F.struct("updated_at", stayed.alias("stayed"))).alias("last"))
    return last.where((F.col("last.updated_at") < F.lit(before)) & ~F.col("last.stayed")).select("employee_id")


def plain_address(email: Column) -> Column:
    """An e-mail address for comparison: lower case, no white space around it, and ``@`` where `` at `` was typed."""
    return F.lower(F.regexp_replace(F.btrim(email, F.lit(" \t\r\n")), r"(?i)\s+at\s+", "@"))


def _flagged(df: DataFrame, people: DataFrame) -> DataFrame:
    """Add ``_gone``: whether the row's employee is among ``people``."""
    return df.join(people.withColumn("_gone", F.lit(True)), "employee_id", "left").withColumn("_gone", F.coalesce("_gone", F.lit(False)))


def erase_columns(df: DataFrame, people: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Null ``columns`` in every row of ``people``; all other rows and columns stay. Adds ``_changed``."""
    flagged = _flagged(df, people)
    changed = F.col("_gone") & F.greatest(*[F.col(c).isNotNull() for c in columns])
    return flagged.select(*[F.when(~F.col("_gone"), F.col(c)).alias(c) if c in columns else c for c in df.columns], changed.alias("_changed"))


def erase_comments(reviews: DataFrame, people: DataFrame, addresses: DataFrame, key: str = "review_id", text: str = "comments") -> DataFrame:
    """Null the text about ``people``, and replace their whole ``addresses (address)`` in all other texts. Adds ``_changed``.

    Only addresses and keys are shuffled to find the matches. ``key`` must be unique.
    """
    found = F.regexp_extract_all(text, F.lit(EMAIL_PATTERN), F.lit(0))
    named = reviews.select(key, F.explode(F.array_distinct(F.transform(found, F.lower))).alias("address"))
    named = named.join(addresses, "address", "left_semi").groupBy(key).agg(F.collect_set("address").alias("_named"))
    joined = _flagged(reviews, people).join(named, key, "left")
    kept = F.transform(found, lambda a: F.when(F.array_contains("_named", F.lower(a)), F.lit(ERASED)).otherwise(a))
    woven = F.array_join(F.flatten(F.zip_with(F.split(text, EMAIL_PATTERN, -1), kept, lambda before, a: F.array(before, F.coalesce(a, F.lit(""))))), "")
    new = F.when(F.col("_gone"), F.lit(None)).when(F.col("_named").isNotNull(), woven).otherwise(F.col(text))
    return joined.withColumn("_new", new).select(*[F.col("_new").alias(c) if c == text else c for c in reviews.columns], (~F.col("_new").eqNullSafe(F.col(text))).alias("_changed"))


def employees_named(responses: DataFrame, key: str = "response_id") -> DataFrame:
    """``key, employee_id, email`` of every employee object in the bodies' data arrays."""
    data = F.expr("try_variant_get(try_parse_json(body), '$.data', 'array<variant>')")
    objects = responses.select(key, F.explode(data).alias("e"))
    return objects.select(key, F.try_variant_get("e", "$.employeeId", "bigint").alias("employee_id"), F.try_variant_get("e", "$.contact.email", "string").alias("email"))


def erase_from_bodies(responses: DataFrame, people: DataFrame, named: DataFrame, fields: tuple[str, ...] = ("fullName", "contact"), key: str = "response_id") -> DataFrame:
    """Drop ``fields`` from the employee objects of ``people``; ``named`` comes from :func:`employees_named`. Adds ``_changed``.

    Bodies without such an object stay as written, all others keep every other field. The body of a successful response
    that is not JSON becomes null, as nobody can tell whom it names. ``key`` must be unique.
    """
    pages = named.join(people, "employee_id", "left_semi").groupBy(key).agg(F.collect_set("employee_id").alias("_ids"))
    joined = responses.join(pages, key, "left").withColumn("_page", F.when(F.col("_ids").isNotNull() | (F.col("status_code") == 200), F.expr("try_parse_json(body)")))
    as_map = lambda v: v.cast("map<string,variant>")
    bare = lambda e: F.to_variant_object(F.map_filter(as_map(e), lambda k, _: ~k.isin(*fields)))
    gone = lambda e: F.coalesce(F.array_contains("_ids", F.try_variant_get(e, "$.employeeId", "bigint")), F.lit(False))
    data = F.transform(F.try_variant_get("_page", "$.data", "array<variant>"), lambda e: F.when(gone(e), bare(e)).otherwise(e))
    page = F.map_concat(F.map_filter(as_map(F.col("_page")), lambda k, _: k != "data"), F.create_map(F.lit("data"), F.to_variant_object(data)))
    holds = F.exists(F.try_variant_get("_page", "$.data", "array<variant>"), lambda e: gone(e) & F.greatest(*[F.try_variant_get(e, f"$.{f}", "variant").isNotNull() for f in fields]))
    unreadable = (F.col("status_code") == 200) & F.col("body").isNotNull() & F.col("_page").isNull()
    body = F.when(unreadable, F.lit(None)).when(F.col("_ids").isNotNull() & holds, F.to_json(F.to_variant_object(page))).otherwise(F.col("body"))
    new = joined.withColumn("_new", body)
    return new.select(*[F.col("_new").alias(c) if c == "body" else c for c in responses.columns], (~F.col("_new").eqNullSafe(F.col("body"))).alias("_changed"))


def erase_people(hr: DataFrame, reviews: DataFrame, responses: DataFrame, before: dt.datetime) -> Mapping[str, DataFrame]:
    """All three tables without the personal data of those who left before ``before``, each with ``_changed`` per row."""
    people = leavers(hr, before)
    named = employees_named(responses)
    addresses = hr.select("employee_id", "email").unionByName(named.select("employee_id", "email"))
    addresses = addresses.join(people, "employee_id", "left_semi").select(plain_address(F.col("email")).alias("address")).where("address is not null").distinct()
    return {
        "hr_employees": erase_columns(hr, people, ("name", "email")),
        "performance_reviews": erase_comments(reviews, people, addresses),
        "api_responses": erase_from_bodies(responses, people, named),
    }
