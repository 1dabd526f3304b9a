"""Declarative data-quality checks.

Each check returns the violating rows as a DataFrame; it passes when that
DataFrame is empty.  Row-level checks accept an optional ``where`` filter
in Spark SQL.  Only counts of violations need to reach the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class CheckDefinitionError(ValueError):
    """A check was declared with parameters it cannot accept."""


def _filtered(df: DataFrame, where: str | None) -> DataFrame:
    return df.where(F.expr(where)) if where else df


def check_not_null(df: DataFrame, column: str, where: str | None = None) -> DataFrame:
    """One violation per row whose column is NULL (rows returned unchanged)."""
    return _filtered(df, where).where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str, where: str | None = None) -> DataFrame:
    """One violation per value occurring more than once; repeated NULLs count too."""
    grouped = _filtered(df, where).groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    return grouped.where(F.col("occurrences") > 1)


def check_unique_combination(df: DataFrame, columns: Sequence[str], where: str | None = None) -> DataFrame:
    """One violation per repeated combination of ``columns`` (NULLs compare equal)."""
    grouped = _filtered(df, where).groupBy(*columns).agg(F.count(F.lit(1)).alias("occurrences"))
    return grouped.where(F.col("occurrences") > 1)


def check_accepted_values(
    df: DataFrame, column: str, values: Sequence[str], where: str | None = None
) -> DataFrame:
    """One violation per distinct non-NULL value outside ``values`` (exact comparison)."""
    c = F.col(column)
    rows = _filtered(df, where).where(c.isNotNull() & ~c.isin(*[F.lit(v) for v in values]))
    return rows.select(c.alias("value")).distinct()


def check_relationships(
    child: DataFrame, column: str, parent: DataFrame, to: str, where: str | None = None
) -> DataFrame:
    """Child rows whose non-NULL key matches no parent key (anti-join, rows unchanged)."""
    keys = parent.select(F.col(to).alias("_parent_key")).distinct()
    rows = _filtered(child, where).where(F.col(column).isNotNull())
    return rows.join(keys, rows[column] == keys["_parent_key"], "left_anti")


def check_row_count(
    df: DataFrame, min_rows: int | None = None, max_rows: int | None = None, where: str | None = None
) -> DataFrame:
    """One row holding the row count when it falls outside the inclusive bounds."""
    if min_rows is None and max_rows is None:
        raise CheckDefinitionError("row_count needs a lower or an upper bound")
    if where:
        raise CheckDefinitionError("row_count does not accept a filter")
    n = F.col("row_count")
    outside = F.lit(False)
    if min_rows is not None:
        outside = outside | (n < min_rows)
    if max_rows is not None:
        outside = outside | (n > max_rows)
    return df.agg(F.count(F.lit(1)).alias("row_count")).where(outside)


def check_expression(df: DataFrame, predicate: str, where: str | None = None) -> DataFrame:
    """Rows for which ``predicate`` is false; a NULL outcome passes."""
    return _filtered(df, where).where(~F.expr(predicate))


def check_sql(spark: SparkSession, query: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """The rows of a user query over named tables; the check passes when it returns none."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def check_gapless(dim_date: DataFrame, key: str = "date_key", date: str = "full_date") -> DataFrame:
    """One row when the calendar's row count differs from its inclusive day span."""
    real = dim_date.where(F.col(key) != -1)
    stats = real.agg(
        F.count(F.lit(1)).alias("rows_present"),
        (F.datediff(F.max(date), F.min(date)) + 1).cast("bigint").alias("days_in_span"),
    )
    return stats.where(F.col("rows_present") != F.coalesce(F.col("days_in_span"), F.lit(0)))


def check_tolerance_share(fact: DataFrame, tolerance: float = 5.0, share: float = 95.0) -> DataFrame:
    """One row with the rounded share within tolerance when the unrounded share is below ``share``."""
    v = F.col("rate_variance_pct")
    stats = fact.where(v.isNotNull()).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.abs(v) <= tolerance).alias("_ok")
    )
    pct = F.lit(100.0) * F.col("_ok") / F.col("_n")
    return stats.where((F.col("_n") > 0) & (pct < share)).select(F.round(pct, 2).alias("pct_within_tolerance"))


def check_new_mismatches(recon: DataFrame, exempt: Sequence[str] = ()) -> DataFrame:
    """Distinct definitional mismatches at locations outside the exemption list."""
    rows = recon.where(F.col("denominator_agreement") == "Definitional mismatch")
    if exempt:
        rows = rows.where(~F.coalesce(F.col("source_location_code").isin(*exempt), F.lit(False)))
    return rows.select("location_name", "median_variance_pct").distinct()


def check_high_water_mark(fact: DataFrame, floor: dt.date | str, date: str = "event_date") -> DataFrame:
    """One row with the latest date when it is before ``floor``; an empty table passes."""
    latest = fact.agg(F.max(date).alias("latest_event_date"))
    return latest.where(F.col("latest_event_date") < F.lit(floor).cast("date"))


def check_freshness(
    runs: DataFrame, as_of: dt.datetime | None = None, days: int = 7
) -> DataFrame:
    """Sources whose latest fetch is older than ``days`` before ``as_of`` (default: now)."""
    limit = (F.lit(as_of).cast("timestamp") if as_of else F.current_timestamp()) - F.make_interval(
        days=F.lit(days)
    )
    latest = runs.groupBy("source_name").agg(F.max("fetched_at_utc").alias("last_fetched"))
    return latest.where(F.col("last_fetched") < limit)
