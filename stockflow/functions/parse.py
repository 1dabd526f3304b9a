"""Strict parsing of landed text into dates and numbers.

Spark's casts are lenient ('NaN' becomes NaN, '2021' a date, '1d' a
number), so each parser guards the cast with a pattern first.  The
``parse_*`` functions expect text that is already trimmed (see
:func:`~stockflow.functions.text.clean_text`); computing the cleaned text
once in an earlier projection keeps it from being recomputed per use.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockflow.functions.text import clean_text

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DECIMAL_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
_INFINITY = float("inf")


def parse_date(text: Column) -> Column:
    """A real calendar date written YYYY-MM-DD, else NULL ('2021-02-30' is NULL)."""
    return F.when(text.rlike(ISO_DATE), text.try_cast("date"))


def parse_double(text: Column) -> Column:
    """A finite decimal number (sign, digits, optional fraction and exponent), else NULL."""
    number = F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))
    # The pattern excludes 'NaN' and 'inf'; an exponent can still overflow to infinity.
    return F.when(F.abs(number) < F.lit(_INFINITY), number)


def strict_date(c: str | Column) -> Column:
    return parse_date(clean_text(c))


def strict_double(c: str | Column) -> Column:
    return parse_double(clean_text(c))


def whole_number(c: str | Column, type_name: str = "int") -> Column:
    """A number that is whole ('2019.0' gives 2019), else NULL."""
    number = strict_double(c)
    return F.when(number == F.floor(number), number.try_cast(type_name))


def rounded_count(c: str | Column) -> Column:
    """A finite number rounded half to even to a whole bigint, else NULL."""
    return F.bround(strict_double(c), 0).try_cast("bigint")


def strict_flag(c: str | Column) -> Column:
    """True only when the trimmed, lower-cased text is exactly 'true'."""
    return F.lower(clean_text(c)).eqNullSafe(F.lit("true"))
