"""Report queries over the marts: listings, rankings, focus views and headline figures.

Positions over tables that grow with the data use the distributed numbering
of :mod:`stockflow.operators.ranking`; a plain window is used only where the
frame is bounded by construction (a top-n, one run, one location's months).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow import config as C
from stockflow.operators.ranking import bounded_positions, global_positions


def coverage_listing(coverage: DataFrame, indicator: str) -> DataFrame:
    """One indicator's series, most complete first."""
    rows = coverage.where(F.col("indicator_code") == indicator)
    order = [
        F.col("reporting_completeness_pct").desc_nulls_last(),
        F.col("source_location_code").asc_nulls_last(),
        F.col("location_key").asc(),
    ]
    return global_positions(rows, order).select(
        "position",
        "location_name",
        "source_location_code",
        "indicator_name",
        "first_observed_date",
        "last_observed_date",
        "days_reported",
        "reporting_completeness_pct",
        "coverage_grade",
    )


def indicator_member_list(dim_indicator: DataFrame) -> DataFrame:
    """The real indicators by display name (bounded by the label vocabulary)."""
    rows = dim_indicator.where(F.col("indicator_key") != C.UNKNOWN_KEY)
    order = [F.col("indicator_name").asc_nulls_last(), F.col("indicator_code").asc_nulls_last()]
    return bounded_positions(rows, order).select(
        "position", "indicator_code", "indicator_name", "measure_semantics", "default_time_aggregation"
    )


def reporting_location_list(peaks: DataFrame) -> DataFrame:
    """Distinct reporting locations by name, with code and region."""
    rows = peaks.select("location_name", "source_location_code", "region").distinct()
    order = [
        F.col("location_name").asc_nulls_last(),
        F.col("source_location_code").asc_nulls_last(),
        F.col("region").asc_nulls_last(),
    ]
    return global_positions(rows, order).select("position", "location_name", "source_location_code", "region")


def headline_stats(fact: DataFrame) -> DataFrame:
    """One row: fact rows, distinct locations and indicators, date range, build time.

    Rows are first summed per series, so the distinct keys are sought among few rows.
    """
    series = fact.groupBy("location_key", "indicator_key").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("event_date").alias("_first"),
        F.max("event_date").alias("_last"),
        F.max("warehouse_built_at").alias("_built"),
    )
    return series.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("fact_rows"),
        F.count_distinct("location_key").alias("locations"),
        F.count_distinct("indicator_key").alias("indicators"),
        F.min("_first").alias("first_date"),
        F.max("_last").alias("last_date"),
        F.max("_built").alias("built_at"),
    )


def variance_bands(fact: DataFrame, edges: Sequence[float] = (1.0, 5.0, 10.0)) -> DataFrame:
    """Histogram of |rate_variance_pct| with inclusive upper edges; empty bands absent."""
    lo, mid, hi = edges
    a = F.abs(F.col("rate_variance_pct"))
    names = [f"Within {lo:g}%", f"{lo:g}% to {mid:g}%", f"{mid:g}% to {hi:g}%", f"Over {hi:g}%"]
    order = F.when(a <= lo, 1).when(a <= mid, 2).when(a <= hi, 3).otherwise(4)
    counted = (
        fact.where(F.col("rate_variance_pct").isNotNull())
        .groupBy(order.alias("band_order"))
        .agg(F.count(F.lit(1)).alias("rows_in_band"))
    )
    total = F.sum("rows_in_band").over(Window.partitionBy())
    label = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("band_order"))
    return counted.select(
        label.alias("band"),
        F.col("band_order").cast("int").alias("band_order"),
        "rows_in_band",
        F.round(F.lit(100.0) * F.col("rows_in_band") / total, 2).alias("pct_of_rows"),
    )


def denominator_findings(recon: DataFrame, n: int = 6) -> DataFrame:
    """Worst disagreements by location and grade: the ``n`` largest absolute mean median variances."""
    groups = (
        recon.where(F.col("denominator_agreement") != "Aligned")
        .groupBy("location_name", "denominator_agreement")
        .agg(
            F.max("publisher_implied_population").alias("publisher_population"),
            F.max("reference_population").alias("reference_population"),
            F.avg("median_variance_pct").alias("_mean"),
            F.sum("rows_compared").alias("rows_compared"),
        )
    )
    order = [
        F.abs("_mean").desc_nulls_last(),
        F.col("location_name").asc_nulls_last(),
        F.col("denominator_agreement").asc_nulls_last(),
    ]
    top = groups.orderBy(*order).limit(n)
    return bounded_positions(top, order).select(
        "position",
        "location_name",
        "denominator_agreement",
        "publisher_population",
        "reference_population",
        F.round("_mean", 1).alias("median_variance_pct"),
        "rows_compared",
    )


def busiest_location(fact: DataFrame, dim_location: DataFrame) -> str | None:
    """The location code with the most fact rows, ties to the smaller code."""
    counts = fact.groupBy("location_key").agg(F.count(F.lit(1)).alias("_n"))
    codes = counts.join(dim_location.select("location_key", "source_location_code"), "location_key")
    top = (
        codes.groupBy("source_location_code")
        .agg(F.sum("_n").alias("_n"))
        .orderBy(F.col("_n").desc(), F.col("source_location_code").asc_nulls_last())
        .first()
    )
    return top["source_location_code"] if top else None


def _rank_order():
    return [
        F.col("peak_per_100k").desc_nulls_last(),
        F.col("source_location_code").asc_nulls_last(),
        F.col("location_key").asc(),
    ]


def top_peaks_with_focus(peaks: DataFrame, indicator: str, focus: str | None, k: int = 14) -> DataFrame:
    """Top ``k`` locations by peak published rate, plus the focus location wherever it ranks.

    Only the first ``k`` rows are sorted.  The focus location's rank is the number of rows ahead of it, and
    it has a row for each time its code is listed.
    """
    ranked = peaks.where((F.col("indicator_code") == indicator) & F.col("peak_per_100k").isNotNull())
    own = ranked.where(F.col("source_location_code") == F.lit(focus)).select("location_key", "peak_per_100k").collect()

    def ahead(row) -> Column:
        peak, code = F.col("peak_per_100k"), F.col("source_location_code")
        before = (code < focus) | ((code == focus) & (F.col("location_key") < row["location_key"]))
        return (peak > row["peak_per_100k"]) | ((peak == row["peak_per_100k"]) & before)

    counts = ranked.agg(F.count(F.lit(1)), *[F.count_if(ahead(row)) for row in own]).first()
    top = bounded_positions(ranked.orderBy(*_rank_order()).limit(k), _rank_order(), "rank")
    for row, rows_ahead in zip(own, counts[1:], strict=True):
        if rows_ahead >= k:
            focused = ranked.where(
                (F.col("location_key") == row["location_key"]) & (F.col("source_location_code") == focus)
            )
            top = top.unionByName(focused.withColumn("rank", F.lit(rows_ahead + 1).cast("int")))
    return top.select(
        "rank",
        "location_name",
        "source_location_code",
        "region",
        "peak_per_100k",
        "peak_per_100k_date",
        "days_observed",
        F.lit(counts[0]).cast("bigint").alias("ranked_total"),
    )


def focus_monthly_series(
    monthly: DataFrame, dim_location: DataFrame, focus: str, indicators: Sequence[str]
) -> DataFrame:
    """One location's monthly series per indicator, marking each indicator's peak month."""
    name = (
        dim_location.where(F.col("source_location_code") == focus)
        .select(F.min("location_name"))
        .scalar()
    )
    rows = monthly.where((F.col("source_location_code") == focus) & F.col("indicator_code").isin(*indicators))
    # One location's months per indicator: bounded by the calendar span.
    w = Window.partitionBy("indicator_code").orderBy(
        F.coalesce(F.col("monthly_per_100k"), F.lit(0.0)).desc(), F.col("year_month").asc()
    )
    return rows.select(
        "indicator_code",
        "year_month",
        F.coalesce(name, F.lit(focus)).alias("location_name"),
        "monthly_per_100k",
        "max_per_100k",
        "monthly_value",
        "days_observed",
        (F.row_number().over(w) == 1).alias("is_peak_month"),
    )


def focus_location_peaks(peaks: DataFrame, focus: str) -> DataFrame:
    """One location's peaks and coverage dates for every indicator it reports."""
    return peaks.where(F.col("source_location_code") == focus).select(
        "indicator_name",
        "care_setting",
        "days_observed",
        "first_observed_date",
        "last_observed_date",
        "peak_value",
        "peak_value_date",
        "peak_per_100k",
        "peak_per_100k_date",
        "mean_per_100k",
    )


def first_named_codes(peaks: DataFrame, n: int = 3) -> list[str]:
    """Codes of the ``n`` smallest distinct non-NULL location names."""
    names = (
        peaks.where(F.col("location_name").isNotNull())
        .select("location_name")
        .distinct()
        .orderBy("location_name")
        .limit(n)
    )
    rows = peaks.join(names, "location_name", "left_semi").select("source_location_code").distinct().collect()
    return sorted(r[0] for r in rows if r[0] is not None)


def compare_location_peaks(peaks: DataFrame, indicator: str, codes: Sequence[str]) -> DataFrame:
    """Peaks of the chosen locations, highest published rate first."""
    rows = peaks.where((F.col("indicator_code") == indicator) & F.col("source_location_code").isin(*codes))
    # One row for each chosen location: bounded by the choice.
    return bounded_positions(rows, _rank_order()).select(
        "position",
        "location_name",
        "source_location_code",
        "peak_value",
        "peak_value_date",
        "peak_per_100k",
        "peak_per_100k_date",
        "days_observed",
        "first_observed_date",
        "last_observed_date",
    )


def compare_location_trend(
    monthly: DataFrame, indicator: str, codes: Sequence[str], scale: str = "per_100k"
) -> DataFrame:
    """Monthly series of the chosen locations on the per-100k or the count scale."""
    if scale not in ("per_100k", "count"):
        raise ValueError(f"scale must be 'per_100k' or 'count', not {scale!r}")
    value = "monthly_per_100k" if scale == "per_100k" else "monthly_value"
    rows = monthly.where((F.col("indicator_code") == indicator) & F.col("source_location_code").isin(*codes))
    return rows.select(
        "month_start_date", "location_name", "source_location_code", F.col(value).alias("value"), "days_observed"
    )


def peak_league_table(peaks: DataFrame, indicator: str, codes: Sequence[str]) -> DataFrame:
    """Every non-NULL peak rate of one indicator, descending, flagging the chosen locations."""
    rows = peaks.where((F.col("indicator_code") == indicator) & F.col("peak_per_100k").isNotNull())
    return global_positions(rows, _rank_order()).select(
        "position",
        "location_name",
        "source_location_code",
        "region",
        "peak_per_100k",
        "peak_per_100k_date",
        "days_observed",
        F.coalesce(F.col("source_location_code").isin(*codes), F.lit(False)).alias("selected"),
    )


def mismatch_listing(recon: DataFrame) -> DataFrame:
    """Series whose published denominator disagrees, largest absolute median variance first."""
    rows = recon.where(F.col("denominator_agreement") != "Aligned")
    order = [
        F.abs("median_variance_pct").desc_nulls_last(),
        F.col("source_location_code").asc_nulls_last(),
        F.col("indicator_code").asc_nulls_last(),
        F.col("location_key").asc(),
    ]
    return global_positions(rows, order).select(
        "position",
        "location_name",
        "source_location_code",
        "indicator_name",
        "denominator_agreement",
        "publisher_implied_population",
        "reference_population",
        F.round("median_variance_pct", 2).alias("median_variance_pct"),
        "rows_compared",
    )


def latest_quality_run(history: DataFrame) -> DataFrame:
    """Results of the newest run, non-passing first, with the run's passed and total counts."""
    stamped = history.withColumn("_at", F.col("executed_at").try_cast("timestamp"))
    newest = stamped.select(F.max_by("run_id", F.struct("_at", "log_seq"))).scalar()
    rows = stamped.where(F.col("run_id") == newest)
    # One run holds one row per declared check: a bounded frame.
    run = Window.partitionBy("run_id")
    order = Window.partitionBy("run_id").orderBy(
        (F.col("status") == "pass").asc(), F.col("test_name").asc_nulls_last(), F.col("log_seq").asc()
    )
    return rows.select(
        F.row_number().over(order).cast("int").alias("position"),
        "run_id",
        "test_name",
        "model",
        "test_type",
        "severity",
        "status",
        "failing_rows",
        F.count_if(F.col("status") == "pass").over(run).alias("passed"),
        F.count(F.lit(1)).over(run).alias("total"),
    )
