"""Null, NaN, number and date handling expressed as Spark column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# The special values a numeric text field may spell out.
SPECIAL_NUMBER_TEXT = ("NaN", "Infinity", "+Infinity", "-Infinity")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """True for null and for floating NaN."""
    c = col(c)
    return c.isNull() | F.isnan(c)


def present(c: str | Column) -> Column:
    """The value, with NaN turned into null."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def strip_ws(c: str | Column) -> Column:
    """Trim white space of any kind (tabs and line breaks included) from both ends."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def text_to_double(c: str | Column) -> Column:
    """Parse numeric text; anything but a plain decimal or a special value gives null."""
    t = strip_ws(c)
    return (
        F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))
        .when(t.isin(*SPECIAL_NUMBER_TEXT), t.try_cast("double"))
    )


def json_value_text(value: str | Column) -> Column:
    """Text of a JSON value held as a variant: a string as it is, a number as a plain decimal.

    Trailing zeros after a number's point are written as one at most. Numbers in exponent form stay in that form.
    """
    text = F.try_variant_get(col(value), "$", "string")
    return F.when(F.schema_of_variant(col(value)).rlike(r",0\)$"), F.concat(text, F.lit(".0"))).otherwise(text)


def json_value_double(value: str | Column, parse_text: Callable[[Column], Column]) -> Column:
    """A JSON value held as a variant as a double: numbers as they are, strings through ``parse_text``."""
    is_text = F.schema_of_variant(col(value)) == "STRING"
    text = F.try_variant_get(col(value), "$", "string")
    return F.when(is_text, parse_text(text)).otherwise(F.try_variant_get(col(value), "$", "double"))


def plain_decimal_to_double(c: str | Column) -> Column:
    """Parse text holding a plain decimal number without exponent; other text gives null."""
    t = strip_ws(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$"), t.try_cast("double"))


def parse_date_text(c: str | Column) -> Column:
    """Read the ISO date a text starts with.

    After trimming white space, ``yyyy-M-d`` followed by nothing, a space or ``T``
    and anything gives that date (a year alone or a year-month gives its first day);
    any other text gives null, never an error. This is Spark's own date cast.
    """
    return col(c).try_cast("date")


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int"))


def month_index(d: str | Column, first_year: int) -> Column:
    """Months since January of ``first_year`` for a date (negative before it)."""
    d = col(d)
    return (F.year(d) - F.lit(first_year)) * 12 + F.month(d) - 1


def exact_avg(c: str | Column) -> Column:
    """Mean of present values summed as decimals, so half-way means round as written.

    A double sum can land a hair below x.xx5 where the exact mean is x.xx5;
    summing the values' decimal form keeps the mean exact to ten places.
    """
    return F.avg(present(c).try_cast("decimal(38,10)"))


def round_to(c: Column, places: int) -> Column:
    """Round half-up to ``places`` and return a double."""
    return F.round(c, places).cast("double")


def ratio(num: Column, den: Column) -> Column:
    """num / den as double, null when den is null or zero."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def salary_band(salary: str | Column) -> Column:
    """Five pay bands by salary, lower bounds inclusive; missing salary gives null."""
    s = col(salary)
    return (
        F.when(is_missing(s), F.lit(None).cast("string"))
        .when(s < 60000, "Junior")
        .when(s < 80000, "Mid")
        .when(s < 100000, "Senior")
        .when(s < 130000, "Staff")
        .otherwise("Principal")
    )


def tenure_years(start: str | Column, end: str | Column) -> Column:
    """Years between two dates as days / 365.25, never negative, null without a start."""
    days = F.datediff(col(end), col(start))
    return F.when(days.isNotNull(), F.greatest(days / F.lit(365.25), F.lit(0.0)))
