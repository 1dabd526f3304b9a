"""The four analytic marts: monthly rollup, peaks, coverage and rate reconciliation.

Each aggregates on surrogate keys first and adds dimension attributes to the
much smaller result.  All aggregates are partial (map-side) aggregates, so
the Unknown location, which collects every unmatched code, never lands whole
on one task.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow import config as C

SERIES = ("location_key", "indicator_key")
# Days that one bitmap holds (about 90 years), and the ordinal of 1970-01-01.
_BITMAP_DAYS = 32_768
_EPOCH = 719_163


def monthly_rollup(
    fact: DataFrame, dim_date: DataFrame, dim_location: DataFrame, dim_indicator: DataFrame
) -> DataFrame:
    """Per location, indicator and month: counts, averages, maxima, and totals for flows.

    ``monthly_value`` and ``monthly_per_100k`` are sums for additive measures
    (flows) and averages for stocks.
    """
    calendar = dim_date.where(F.col("date_key") != C.UNKNOWN_KEY).select(
        "date_key", "year_month", "month_start_date", "calendar_year"
    )
    monthly = (
        fact.where(F.col("date_key") != C.UNKNOWN_KEY)
        .join(calendar, "date_key")
        .groupBy(*SERIES, "year_month", "month_start_date", "calendar_year")
        .agg(
            F.count(F.lit(1)).alias("days_observed"),
            F.avg("reported_value").alias("avg_value"),
            F.max("reported_value").alias("max_value"),
            F.sum("reported_value").alias("_sum_value"),
            F.avg("reported_per_100k").alias("avg_per_100k"),
            F.max("reported_per_100k").alias("max_per_100k"),
            F.sum("reported_per_100k").alias("_sum_per_100k"),
            F.avg("derived_per_100k").alias("avg_derived_per_100k"),
            F.count_if("is_statistical_outlier").alias("outlier_days"),
        )
    )
    indicators = dim_indicator.select(
        "indicator_key",
        "indicator_code",
        "indicator_name",
        "care_setting",
        "metric_type",
        "measure_semantics",
        "is_additive_over_time",
    )
    locations = dim_location.select(
        "location_key", "location_name", "source_location_code", "region", "sub_region", "location_type"
    )
    joined = monthly.join(F.broadcast(indicators), "indicator_key").join(locations, "location_key")
    additive = F.col("is_additive_over_time")
    return joined.select(
        "year_month",
        "month_start_date",
        "calendar_year",
        "location_key",
        "location_name",
        "source_location_code",
        "region",
        "sub_region",
        "location_type",
        "indicator_key",
        "indicator_code",
        "indicator_name",
        "care_setting",
        "metric_type",
        "measure_semantics",
        "is_additive_over_time",
        "days_observed",
        "avg_value",
        "max_value",
        F.when(additive, F.col("_sum_value")).alias("total_value"),
        "avg_per_100k",
        "max_per_100k",
        F.when(additive, F.col("_sum_per_100k")).alias("total_per_100k"),
        "avg_derived_per_100k",
        F.when(additive, F.col("_sum_value")).otherwise(F.col("avg_value")).alias("monthly_value"),
        F.when(additive, F.col("_sum_per_100k")).otherwise(F.col("avg_per_100k")).alias("monthly_per_100k"),
        "outlier_days",
    )


def _peak_order(value: str):
    """Largest value first, NULLs last, ties to the earliest date."""
    return F.struct(
        F.col(value).isNotNull().alias("present"),
        F.col(value).alias("value"),
        (-F.unix_date("event_date")).alias("earliness"),
    )


def peak_pressure(fact: DataFrame, dim_location: DataFrame, dim_indicator: DataFrame) -> DataFrame:
    """Per series: the count peak and, chosen separately, the published-rate peak, with dates."""
    series = fact.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("days_observed"),
        F.min("event_date").alias("first_observed_date"),
        F.max("event_date").alias("last_observed_date"),
        F.avg("reported_value").alias("mean_value"),
        F.avg("reported_per_100k").alias("mean_per_100k"),
        F.max_by(F.struct("reported_value", "event_date"), _peak_order("reported_value")).alias("_vp"),
        F.max_by(
            F.struct("reported_per_100k", "event_date", "derived_per_100k"), _peak_order("reported_per_100k")
        ).alias("_rp"),
    )
    locations = dim_location.select(
        "location_key",
        "location_name",
        "source_location_code",
        "iso_alpha_3",
        "region",
        "sub_region",
        "location_type",
    )
    indicators = dim_indicator.select(
        "indicator_key", "indicator_code", "indicator_name", "care_setting", "metric_type", "measure_semantics"
    )
    joined = series.join(locations, "location_key", "left").join(F.broadcast(indicators), "indicator_key", "left")
    return joined.select(
        "location_key",
        "location_name",
        "source_location_code",
        "iso_alpha_3",
        "region",
        "sub_region",
        "location_type",
        "indicator_key",
        "indicator_code",
        "indicator_name",
        "care_setting",
        "metric_type",
        "measure_semantics",
        "days_observed",
        "first_observed_date",
        "last_observed_date",
        "mean_value",
        "mean_per_100k",
        F.col("_vp.reported_value").alias("peak_value"),
        F.col("_vp.event_date").alias("peak_value_date"),
        F.col("_rp.reported_per_100k").alias("peak_per_100k"),
        F.col("_rp.event_date").alias("peak_per_100k_date"),
        F.col("_rp.derived_per_100k").alias("peak_derived_per_100k"),
    )


def coverage_grades(
    fact: DataFrame,
    dim_location: DataFrame,
    dim_indicator: DataFrame,
    rules: C.CoverageRules = C.CoverageRules(),
) -> DataFrame:
    """Per series: completeness over its own span, lag behind the dataset, rows lacking population.

    The days of a series are marked in bitmaps, which every task fills for its own rows and which are
    merged after one shuffle; distinct dates would be shuffled one by one, and twice.
    """
    first, latest = fact.agg(F.min("event_date"), F.max("event_date")).first()
    day = F.unix_date("event_date")
    spans = range(first.toordinal() - _EPOCH, latest.toordinal() - _EPOCH + 1, _BITMAP_DAYS) if latest else ()
    bitmaps = [
        F.bitmap_count(F.bitmap_construct_agg(F.when(day.between(start, start + _BITMAP_DAYS - 1), (day - start).cast("bigint"))))
        for start in spans
    ]
    series = fact.groupBy(*SERIES).agg(
        F.min("event_date").alias("first_observed_date"),
        F.max("event_date").alias("last_observed_date"),
        reduce(Column.__add__, bitmaps, F.lit(0)).cast("bigint").alias("days_reported"),
        F.count_if("is_population_unknown").alias("rows_without_population"),
    )
    span = (F.datediff("last_observed_date", "first_observed_date") + 1).cast("bigint")
    series = series.withColumn("days_in_span", span).withColumn(
        "_pct", F.lit(100.0) * F.col("days_reported") / F.col("days_in_span")
    )
    locations = dim_location.select(
        "location_key", "location_name", "source_location_code", "region", "location_type", "has_population_data"
    )
    indicators = dim_indicator.select("indicator_key", "indicator_code", "indicator_name", "reporting_frequency")
    joined = series.join(locations, "location_key", "left").join(F.broadcast(indicators), "indicator_key", "left")
    freq, pct = F.col("reporting_frequency"), F.col("_pct")
    grade = (
        F.when((freq == "Weekly") & (pct >= rules.weekly_complete), F.lit("Complete"))
        .when((freq == "Daily") & (pct >= rules.daily_complete), F.lit("Complete"))
        .when((freq == "Daily") & (pct >= rules.daily_partial), F.lit("Partial"))
        .otherwise(F.lit("Sparse"))
    )
    return joined.select(
        "location_key",
        "location_name",
        "source_location_code",
        "region",
        "location_type",
        "has_population_data",
        "indicator_key",
        "indicator_code",
        "indicator_name",
        "reporting_frequency",
        "first_observed_date",
        "last_observed_date",
        "days_reported",
        "days_in_span",
        F.round(pct, 2).alias("reporting_completeness_pct"),
        F.datediff(F.lit(latest).cast("date"), F.col("last_observed_date")).cast("bigint").alias("days_behind_dataset"),
        "rows_without_population",
        grade.alias("coverage_grade"),
    )


def rate_reconciliation(
    fact: DataFrame,
    dim_location: DataFrame,
    dim_indicator: DataFrame,
    rules: C.AgreementRules = C.AgreementRules(),
    median: Callable[[Column], Column] = F.median,
) -> DataFrame:
    """Published against derived rates per series, graded by the absolute median variance.

    One aggregate per series.  A compared row needs a population, which the
    Unknown location never has, so a group holds at most one row per day.
    """
    tol = F.lit(rules.tolerance)
    stats = (
        fact.where(F.col("rate_variance_pct").isNotNull() & (F.col("reported_per_million") > 0))
        .select(
            *SERIES,
            F.col("rate_variance_pct").alias("v"),
            (F.col("reported_value") / (F.col("reported_per_million") / F.lit(1e6))).alias("implied"),
            F.col("population").cast("double").alias("pop"),
        )
        .groupBy(*SERIES)
        .agg(
            F.count(F.lit(1)).alias("rows_compared"),
            F.avg("v").alias("mean_variance_pct"),
            F.min("v").alias("min_variance_pct"),
            F.max("v").alias("max_variance_pct"),
            F.max(F.abs("v")).alias("max_abs_variance_pct"),
            F.count_if(F.abs("v") > tol).alias("rows_over_5pct"),
            F.count_if(F.abs("v") <= tol).alias("_within"),
            median(F.col("v")).alias("median_variance_pct"),
            F.round(median(F.col("implied")), 0).alias("publisher_implied_population"),
            F.round(median(F.col("pop")), 0).alias("reference_population"),
        )
    )
    locations = dim_location.select("location_key", "location_name", "source_location_code", "region")
    indicators = dim_indicator.select("indicator_key", "indicator_code", "indicator_name")
    joined = (
        stats.join(locations, "location_key")
        .join(F.broadcast(indicators), "indicator_key")
    )
    gap = F.abs(F.col("median_variance_pct"))
    agreement = (
        F.when(gap <= rules.aligned, F.lit("Aligned"))
        .when(gap <= rules.vintage, F.lit("Vintage difference"))
        .otherwise(F.lit("Definitional mismatch"))
    )
    return joined.select(
        "location_key",
        "location_name",
        "source_location_code",
        "region",
        "indicator_key",
        "indicator_code",
        "indicator_name",
        "rows_compared",
        "mean_variance_pct",
        "median_variance_pct",
        "min_variance_pct",
        "max_variance_pct",
        "max_abs_variance_pct",
        "rows_over_5pct",
        F.round(F.lit(100.0) * F.col("_within") / F.col("rows_compared"), 2).alias("pct_within_5pct"),
        "publisher_implied_population",
        "reference_population",
        agreement.alias("denominator_agreement"),
    )


def approx_rate_reconciliation(
    fact: DataFrame,
    dim_location: DataFrame,
    dim_indicator: DataFrame,
    rules: C.AgreementRules = C.AgreementRules(),
    accuracy: int = 10_000,
) -> DataFrame:
    """:func:`rate_reconciliation` with sketch medians (rank error at most 1 / accuracy)."""

    def sketch(value: Column) -> Column:
        return F.percentile_approx(value, 0.5, accuracy)

    return rate_reconciliation(fact, dim_location, dim_indicator, rules, median=sketch)


def series_date_gaps(fact: DataFrame, step: int = 1) -> DataFrame:
    """Neighbouring distinct dates of a series that are not ``step`` days apart.

    A window over one series holds at most one row per calendar day, because
    dates are made distinct first.
    """
    dates = fact.select(*SERIES, "event_date").distinct()
    nxt = F.lead("event_date").over(Window.partitionBy(*SERIES).orderBy("event_date"))
    steps = dates.select(
        *SERIES, F.col("event_date").alias("gap_start"), nxt.alias("gap_end")
    ).where(F.col("gap_end").isNotNull())
    return steps.withColumn("days_between", F.datediff("gap_end", "gap_start")).where(
        F.col("days_between") != step
    )


def weekly_series_spacing(fact: DataFrame, dim_indicator: DataFrame, step: int = 7) -> DataFrame:
    """Steps between neighbouring dates of weekly series that are not one week.

    Monthly flow totals sum whatever weekly rows exist, so a weekly series
    reported at a shorter or irregular step would be over- or under-counted.
    """
    weekly = dim_indicator.where(F.col("reporting_frequency") == "Weekly").select("indicator_key")
    return series_date_gaps(fact.join(F.broadcast(weekly), "indicator_key", "left_semi"), step)


def regional_rollup(monthly: DataFrame, dim_location: DataFrame, population: DataFrame) -> DataFrame:
    """Monthly activity per region and indicator, with a rate over the locations whose population is known.

    A location is left out where its parent reports a value for the same indicator and month, because the
    parent's figure already counts it.  The rate is computed from sums, not averaged from rates.
    """
    rows = monthly.where(F.col("location_key") != C.UNKNOWN_KEY).join(
        dim_location.select("location_key", "parent_iso_alpha_3"), "location_key"
    )
    same = ("indicator_code", "year_month")
    reported = rows.where(F.col("monthly_value").isNotNull())
    parents = reported.select(*same, F.col("source_location_code").alias("parent_iso_alpha_3")).distinct()
    # A country is its own parent in the location list and stays.
    has_parent = F.col("parent_iso_alpha_3") != F.col("source_location_code")
    parent = F.when(has_parent, F.col("parent_iso_alpha_3"))
    counted = rows.withColumn("parent_iso_alpha_3", parent).join(parents, ["parent_iso_alpha_3", *same], "left_anti")
    people = population.groupBy("location_key", "calendar_year").agg(F.max("population").alias("_people"))
    counted = counted.join(people, ["location_key", "calendar_year"], "left")
    covered = F.col("monthly_value").isNotNull() & F.col("_people").isNotNull()
    # The largest rate wins, of equal ones the smaller code; rows without a rate have no order and never win.
    rate, code = F.col("monthly_per_100k"), F.col("source_location_code")
    highest = F.min_by(code, F.when(rate.isNotNull(), F.struct((-rate).alias("rate"), code.alias("code"))))
    rates = counted.groupBy(F.coalesce("region", F.lit(C.UNCLASSIFIED_REGION)).alias("region"), *same).agg(
        F.count(F.lit(1)).alias("locations"),
        F.sum("monthly_value").alias("total_value"),
        F.count_if(covered).alias("covered_locations"),
        F.sum(F.when(covered, F.col("_people"))).alias("population"),
        F.sum(F.when(covered, F.col("monthly_value"))).alias("_covered_value"),
        highest.alias("highest_location_code"),
    )
    return rates.select(
        "region",
        *same,
        "locations",
        "total_value",
        "covered_locations",
        "population",
        (F.col("_covered_value") / (F.col("population") / F.lit(1e5))).alias("per_100k"),
        "highest_location_code",
    )


def unit_total_comparison(fact: DataFrame, dim_location: DataFrame, dim_indicator: DataFrame) -> DataFrame:
    """Per day, a location's own figure against the total of the units that name it as their parent.

    ``units_known`` counts the units that ever report the indicator, so a day on which some are missing shows.
    """
    locations = dim_location.select("location_key", "source_location_code", "parent_iso_alpha_3")
    indicators = dim_indicator.select("indicator_key", "indicator_code")
    rows = (
        fact.where((F.col("location_key") != C.UNKNOWN_KEY) & F.col("reported_value").isNotNull())
        .join(locations, "location_key")
        .join(F.broadcast(indicators), "indicator_key")
    )
    day = ("parent_code", "indicator_code", "event_date")
    units = rows.where(F.col("parent_iso_alpha_3") != F.col("source_location_code")).withColumnRenamed(
        "parent_iso_alpha_3", "parent_code"
    )
    totals = units.groupBy(*day).agg(F.sum("reported_value").alias("units_value"), F.count(F.lit(1)).alias("units_reporting"))
    known = units.groupBy(*day[:2]).agg(F.count_distinct("location_key").alias("units_known"))
    own = rows.select(
        F.col("source_location_code").alias("parent_code"), *day[1:], F.col("reported_value").alias("own_value")
    )
    gap = F.lit(100.0) * (F.col("units_value") - F.col("own_value")) / F.nullif(F.col("own_value"), F.lit(0.0))
    return (
        own.join(totals, list(day))
        .join(known, list(day[:2]))
        .select(
            *day,
            "own_value",
            "units_value",
            "units_reporting",
            "units_known",
            (F.col("units_reporting") == F.col("units_known")).alias("is_complete"),
            gap.alias("gap_pct"),
        )
    )


def pressure_periods(
    fact: DataFrame, dim_location: DataFrame, dim_indicator: DataFrame, share: float = 0.5, longest_gap: int = 7
) -> DataFrame:
    """Periods in which a stock series kept to at least ``share`` of its own peak.

    Outliers do not set the peak.  Reporting gaps of up to ``longest_gap`` days do not end a period, a lower
    value does.  A series has at most one row a day, so its window stays small.
    """
    stocks = dim_indicator.where(~F.col("is_additive_over_time")).select("indicator_key", "indicator_code")
    rows = fact.where((F.col("location_key") != C.UNKNOWN_KEY) & F.col("reported_value").isNotNull()).join(
        F.broadcast(stocks), "indicator_key"
    )
    value, date = F.col("reported_value"), F.col("event_date")
    whole = Window.partitionBy(*SERIES)
    in_order = whole.orderBy("event_date")
    marked = (
        rows.withColumn("_peak", F.max(F.when(~F.col("is_statistical_outlier"), value)).over(whole))
        .withColumn("_last", F.max(date).over(whole))
        .where(F.col("_peak") > 0)
        .withColumn("_high", value >= F.lit(share) * F.col("_peak"))
    )
    goes_on = F.lag("_high").over(in_order) & (F.datediff(date, F.lag(date).over(in_order)) <= longest_gap)
    marked = marked.withColumn("_starts", F.col("_high") & ~F.coalesce(goes_on, F.lit(False)))
    periods = (
        marked.withColumn("_period", F.count_if("_starts").over(in_order))
        .where("_high")
        .groupBy(*SERIES, "indicator_code", "_period")
        .agg(
            F.min(date).alias("start_date"),
            F.max(date).alias("end_date"),
            F.count(F.lit(1)).alias("days_high"),
            F.max(value).alias("highest_value"),
            F.max_by(date, _peak_order("reported_value")).alias("highest_date"),
            F.max("_last").alias("_last"),
        )
    )
    codes = dim_location.select("location_key", "source_location_code")
    return periods.join(codes, "location_key").select(
        *SERIES,
        "source_location_code",
        "indicator_code",
        "start_date",
        "end_date",
        "days_high",
        "highest_value",
        "highest_date",
        (F.col("end_date") == F.col("_last")).alias("is_ongoing"),
    )
