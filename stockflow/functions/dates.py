"""Calendar attributes, ISO 8601 weeks included."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_year(d: Column) -> Column:
    return F.extract(F.lit("YEAROFWEEK"), d).cast("bigint")


def iso_week(d: Column) -> Column:
    return F.weekofyear(d).cast("bigint")


def iso_day_of_week(d: Column) -> Column:
    """1 for Monday to 7 for Sunday."""
    return (F.weekday(d) + 1).cast("bigint")


def week_start(d: Column) -> Column:
    """The Monday of the ISO week."""
    return F.trunc(d, "week")


def yyyymmdd_key(d: Column) -> Column:
    return F.date_format(d, "yyyyMMdd").cast("int")
