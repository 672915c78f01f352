"""Column expressions shared by the tables and reports.

All of them are built from Spark's built-in functions so that they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_int(text: Column) -> Column:
    """Text to int; null when the text is not a whole number (``\\N``, ``12.5``, ``''``)."""
    return text.try_cast("int")


def to_points(text: Column) -> Column:
    """Points text to decimal(9,2); null when the text is not a number."""
    return text.try_cast("decimal(9,2)")


def to_date(text: Column) -> Column:
    """A ``yyyy-MM-dd`` text to a date; null for any other shape or an impossible day."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), text.try_cast("date"))


def cast_as(text: Column, dtype: str) -> Column:
    """Apply the flat-table cast named by a column spec."""
    if dtype == "int":
        return to_int(text)
    if dtype == "decimal":
        return to_points(text)
    if dtype == "date":
        return to_date(text)
    return text


def lap_ms(text: Column) -> Column:
    """A lap time ``m:ss.fff`` in milliseconds; null for any other text."""
    pattern = r"^([0-9]+):([0-9]{2})\.([0-9]{3})$"
    minutes = F.regexp_extract(text, pattern, 1).cast("bigint")
    seconds = F.regexp_extract(text, pattern, 2).cast("bigint")
    millis = F.regexp_extract(text, pattern, 3).cast("bigint")
    return F.when(text.rlike(pattern), minutes * 60000 + seconds * 1000 + millis)


def is_dnf(status: Column) -> Column:
    """An entry did not finish unless its status is 'Finished' or a lap deficit '+...'."""
    return F.coalesce(~((status == F.lit("Finished")) | status.startswith("+")), F.lit(True))


def plain_decimal_text(value: Column) -> Column:
    """A decimal as text without trailing fractional zeros: 16.00 -> 16, 12.50 -> 12.5."""
    text = value.cast("string")
    stripped = F.regexp_replace(F.regexp_replace(text, "0+$", ""), r"\.$", "")
    return F.when(text.contains("."), stripped).otherwise(text)
