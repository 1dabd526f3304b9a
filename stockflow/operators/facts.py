"""Unit pivot, key resolution, denominators and derived rates: the two facts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow import config as C
from stockflow.operators.members import with_key

OBSERVATION_KEY = ("source_location_code", "event_date", "base_indicator_code")


def pivot_units(feed: DataFrame) -> DataFrame:
    """Fold the count row and the per-million row of each observation into one row.

    Either unit may be missing (NULL).  The outlier flag holds if any row has it.
    """
    unit = F.col("unit")
    value = F.col("metric_value")
    return feed.groupBy(*OBSERVATION_KEY).agg(
        F.max(F.when(unit == C.COUNT_UNIT, value)).alias("reported_value"),
        F.max(F.when(unit == C.RATE_UNIT, value)).alias("reported_per_million"),
        F.bool_or("is_statistical_outlier").alias("is_statistical_outlier"),
    )


def population_fact(valid_population: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Annual population per location key (-1 when no location has the code)."""
    locations = dim_location.where(F.col("location_key") != C.UNKNOWN_KEY).select(
        "location_key", F.col("source_location_code").alias("_code")
    )
    joined = valid_population.join(
        locations, valid_population["iso_alpha_3"] == locations["_code"], "left"
    )
    return with_key(joined, "location_key").select(
        "location_key",
        "calendar_year",
        "population",
        (F.col("population") / F.lit(1e6)).alias("population_millions"),
        F.col("iso_alpha_3").alias("source_location_code"),
    )


def derive_rates(value: Column, rate: Column, population: Column) -> dict[str, Column]:
    """Published per-100k and the rates derived from the reference population."""
    known = population > 0
    derived_per_million = value / (population / F.lit(1e6))
    return {
        "reported_per_100k": rate / F.lit(10.0),
        "derived_per_million": F.when(known, derived_per_million),
        "derived_per_100k": F.when(known, value / (population / F.lit(1e5))),
        "rate_variance_pct": F.when(
            known & (rate > 0), F.lit(100.0) * (derived_per_million - rate) / rate
        ),
    }


FACT_COLUMNS = (
    "date_key",
    "location_key",
    "indicator_key",
    "event_date",
    "reported_value",
    "reported_per_million",
    "reported_per_100k",
    "population",
    "derived_per_million",
    "derived_per_100k",
    "rate_variance_pct",
    "is_statistical_outlier",
    "is_population_unknown",
    "warehouse_built_at",
)


def activity_fact(
    pivoted: DataFrame,
    dim_date: DataFrame,
    dim_location: DataFrame,
    dim_indicator: DataFrame,
    population: DataFrame,
    built_at: dt.datetime,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per pivoted observation with surrogate keys, denominator and derived rates.

    ``keep`` names columns of ``pivoted`` to keep beside those of the fact.

    The indicator dimension is bounded by the label vocabulary and is
    broadcast.  The calendar follows the earliest and latest date, and the
    location lookup and population snapshot grow with the feeds, so adaptive
    execution picks their join strategy from measured sizes.  A code listed twice resolves to
    its smallest key, so the fact keeps one row per observation.
    """
    dates = dim_date.where(F.col("date_key") != C.UNKNOWN_KEY).select(
        F.col("full_date").alias("event_date"), "date_key"
    )
    indicators = dim_indicator.where(F.col("indicator_key") != C.UNKNOWN_KEY).select(
        F.col("indicator_code").alias("base_indicator_code"), "indicator_key"
    )
    locations = (
        dim_location.where(F.col("location_key") != C.UNKNOWN_KEY)
        .groupBy("source_location_code")
        .agg(F.min("location_key").alias("location_key"))
    )
    pops = population.where(F.col("location_key") != C.UNKNOWN_KEY).select(
        "location_key", F.col("calendar_year").alias("_year"), "population"
    )
    keyed = (
        pivoted.join(dates, "event_date", "left")
        .join(F.broadcast(indicators), "base_indicator_code", "left")
        .join(locations, "source_location_code", "left")
    )
    keyed = with_key(with_key(with_key(keyed, "date_key"), "location_key"), "indicator_key")
    keyed = keyed.withColumn("_year", F.year("event_date")).join(pops, ["location_key", "_year"], "left")
    rates = derive_rates(F.col("reported_value"), F.col("reported_per_million"), F.col("population"))
    return keyed.withColumns(rates).withColumns(
        {
            "is_population_unknown": F.col("population").isNull(),
            "warehouse_built_at": F.lit(built_at).cast("timestamp"),
        }
    ).select(*FACT_COLUMNS, *keep)
