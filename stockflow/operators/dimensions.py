"""Calendar, location and indicator dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow import config as C
from stockflow.functions import dates as D
from stockflow.operators.members import add_unknown_member, flag_present
from stockflow.operators.ranking import bounded_positions, dense_keys


def date_spine(df: DataFrame, date: str = "event_date") -> DataFrame:
    """Every day from 1 January of the earliest year to 31 December of the latest.

    The spine is bounded by the covered years, not by the data volume.
    """
    bounds = df.agg(F.min(date).alias("lo"), F.max(date).alias("hi")).where(F.col("lo").isNotNull())
    last = F.make_date(F.year("hi"), F.lit(12), F.lit(31))
    days = F.sequence(F.trunc("lo", "year"), last, F.expr("INTERVAL 1 DAY"))
    return bounds.select(F.explode(days).alias("full_date"))


UNKNOWN_DATE = {
    "date_key": C.UNKNOWN_KEY,
    "quarter_label": "Unknown",
    "month_name": "Unknown",
    "year_month": "Unknown",
    "iso_week_label": "Unknown",
    "day_name": "Unknown",
}


def dim_date(df: DataFrame, date: str = "event_date") -> DataFrame:
    """The gapless calendar over the whole years of ``date``, plus the Unknown member."""
    d = F.col("full_date")
    year = F.year(d).cast("bigint")
    quarter = F.quarter(d).cast("bigint")
    iso_y, iso_w = D.iso_year(d), D.iso_week(d)
    dow = D.iso_day_of_week(d)
    calendar = date_spine(df, date).select(
        D.yyyymmdd_key(d).alias("date_key"),
        d.alias("full_date"),
        year.alias("calendar_year"),
        quarter.alias("calendar_quarter"),
        F.concat(year.cast("string"), F.lit("-Q"), quarter.cast("string")).alias("quarter_label"),
        F.month(d).cast("bigint").alias("calendar_month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.trunc(d, "month").alias("month_start_date"),
        iso_y.alias("iso_year"),
        iso_w.alias("iso_week"),
        F.concat(iso_y.cast("string"), F.lit("-W"), F.lpad(iso_w.cast("string"), 2, "0")).alias(
            "iso_week_label"
        ),
        D.week_start(d).alias("week_start_date"),
        F.dayofmonth(d).cast("bigint").alias("day_of_month"),
        dow.alias("iso_day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        (dow >= 6).alias("is_weekend"),
        (d == F.last_day(d)).alias("is_month_end"),
    )
    return add_unknown_member(calendar, UNKNOWN_DATE)


LOCATION_COLUMNS = (
    "location_key",
    "source_location_code",
    "location_name",
    "iso_alpha_2",
    "iso_alpha_3",
    "location_type",
    "parent_iso_alpha_3",
    "region",
    "sub_region",
    "intermediate_region",
    "has_population_data",
    "reports_hospital_activity",
    "classification_source",
)

UNKNOWN_LOCATION = {
    "location_key": C.UNKNOWN_KEY,
    "source_location_code": "UNKNOWN",
    "location_name": "Unknown",
    "location_type": "Unknown",
    "region": "Unknown",
    "sub_region": "Unknown",
    "intermediate_region": "Unknown",
    "has_population_data": False,
    "reports_hospital_activity": False,
    "classification_source": "system",
}


def dim_location(locations: DataFrame, feed: DataFrame) -> DataFrame:
    """Every listed location, reporting or not, with dense keys and the Unknown member.

    ``feed`` is the valid activity; a location reports when its code occurs there.
    """
    flagged = flag_present(
        locations, "source_location_code", feed, "source_location_code", "reports_hospital_activity"
    ).withColumn(
        "intermediate_region", F.coalesce("intermediate_region", F.lit(C.NO_INTERMEDIATE_REGION))
    )
    keyed = dense_keys(flagged, ["source_location_code"], "location_key")
    return add_unknown_member(keyed.select(*LOCATION_COLUMNS), UNKNOWN_LOCATION)


INDICATOR_COLUMNS = (
    "indicator_key",
    "indicator_code",
    "indicator_name",
    "care_setting",
    "metric_type",
    "reporting_frequency",
    "measure_semantics",
    "is_additive_over_time",
    "default_time_aggregation",
    "source_count_label",
    "source_rate_label",
)

UNKNOWN_INDICATOR = {
    "indicator_key": C.UNKNOWN_KEY,
    "indicator_code": "unknown",
    "indicator_name": "Unknown",
    "care_setting": "Unknown",
    "metric_type": "Unknown",
    "reporting_frequency": "Unknown",
    "measure_semantics": "Unknown",
    "is_additive_over_time": False,
    "default_time_aggregation": "avg",
}


def dim_indicator(feed: DataFrame) -> DataFrame:
    """One row per base indicator of the valid activity, plus the Unknown member.

    Base codes combine one of two frequencies, settings and metrics, so the
    dimension is bounded by the vocabulary and its keys need no distributed sort.
    Spark sorts what it aggregates into text, so the feed is first reduced to
    its distinct labels; without their count, Spark would join both steps into one.
    """
    label = F.col("source_indicator_label")
    attributes = ("care_setting", "metric_type", "reporting_frequency", "measure_semantics", "unit")
    labels = feed.groupBy("base_indicator_code", *attributes, label).count().where("count > 0")
    grouped = labels.groupBy(F.col("base_indicator_code").alias("indicator_code")).agg(
        F.min("care_setting").alias("care_setting"),
        F.min("metric_type").alias("metric_type"),
        F.min("reporting_frequency").alias("reporting_frequency"),
        F.min("measure_semantics").alias("measure_semantics"),
        F.max(F.when(F.col("unit") == C.COUNT_UNIT, label)).alias("source_count_label"),
        F.max(F.when(F.col("unit") == C.RATE_UNIT, label)).alias("source_rate_label"),
    )
    additive = F.col("metric_type").isin(*C.ADDITIVE_METRICS)
    described = grouped.withColumns(
        {
            "indicator_name": F.concat_ws(" ", "reporting_frequency", "care_setting", "metric_type"),
            "is_additive_over_time": additive,
            "default_time_aggregation": F.when(additive, F.lit("sum")).otherwise(F.lit("avg")),
        }
    )
    keyed = bounded_positions(described, [F.col("indicator_code").asc()], "indicator_key")
    return add_unknown_member(keyed.select(*INDICATOR_COLUMNS), UNKNOWN_INDICATOR)
