"""Query entry points: each takes a Spark session and a landed-data folder.

They share one :class:`~stockflow.plans.warehouse.Warehouse` per session and
folder, so staged tables, dimensions and facts are built and written once
and every later query reads them from Parquet.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow import config as C
from stockflow.functions.text import WHITE_SPACE
from stockflow.operators import checks as Q
from stockflow.operators import marts, reports, revisions
from stockflow.operators.headers import heading_listing, schema_contract
from stockflow.operators.labels import decompose_labels
from stockflow.operators.outliers import approx_mad_scores, mad_scores
from stockflow.operators.streaks import check_trend
from stockflow.plans import publish, staging
from stockflow.plans.suite import declared_suite, run_summaries, run_suite
from stockflow.plans.warehouse import Warehouse, warehouse_for
from stockflow.session import scratch_path
from stockflow.sources.files import file_fingerprints
from stockflow.sources.profile import catalog_profile
from stockflow.sources.tables import read_landed, table_path

SERIES_KEY = staging.SERIES_KEY
OUTLIER_COLUMNS = (
    "source_location_code",
    "event_date",
    "source_indicator_label",
    "metric_value",
    "series_median",
    "mad",
    "score",
)


def _w(spark: SparkSession, folder: str) -> Warehouse:
    return warehouse_for(spark, folder)


def _landed(spark: SparkSession, folder: str, names=C.LANDED_TABLES) -> dict[str, DataFrame]:
    return {name: read_landed(spark, folder, name) for name in names}


# -- staging -----------------------------------------------------------------------------


def activity_typed(spark: SparkSession, folder: str) -> DataFrame:
    return _w(spark, folder).typed_activity


def activity_dedupe_last(spark: SparkSession, folder: str) -> DataFrame:
    return _w(spark, folder).deduped_activity


def indicator_label_decompose(spark: SparkSession, folder: str) -> DataFrame:
    deduped = _w(spark, folder).deduped_activity
    staging.require_known_labels(deduped)
    return decompose_labels(deduped)


def activity_outlier_flags(spark: SparkSession, folder: str, threshold: float = C.OUTLIER_THRESHOLD) -> DataFrame:
    scored = mad_scores(_w(spark, folder).deduped_activity, "metric_value", SERIES_KEY)
    return scored.where(F.col("score") > threshold).select(*OUTLIER_COLUMNS)


def outlier_flags_approx(spark: SparkSession, folder: str, threshold: float = C.OUTLIER_THRESHOLD) -> DataFrame:
    scored = approx_mad_scores(_w(spark, folder).deduped_activity, "metric_value", SERIES_KEY)
    return scored.where(F.col("middle_score") > threshold).select(*OUTLIER_COLUMNS)


def stage_activity(spark: SparkSession, folder: str) -> DataFrame:
    return _w(spark, folder).staged_activity


def valid_activity_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _w(spark, folder).valid_activity


def stage_geography(spark: SparkSession, folder: str) -> DataFrame:
    return _w(spark, folder).geography


def stage_overrides(spark: SparkSession, folder: str) -> DataFrame:
    return _w(spark, folder).overrides


def stage_population(spark: SparkSession, folder: str) -> DataFrame:
    return _w(spark, folder).population


def valid_population_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _w(spark, folder).valid_population


def staged_locations(spark: SparkSession, folder: str) -> DataFrame:
    return _w(spark, folder).staged_locations


def stage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stage every feed (countries before population) and report the disposition counts."""
    return _w(spark, folder).staging_audit


def schema_contract_check(spark: SparkSession, folder: str) -> DataFrame:
    return schema_contract(
        spark, [(read_landed(spark, folder, c.table_name), c) for c in C.SOURCE_CONTRACTS]
    )


def header_normalize(spark: SparkSession, folder: str) -> DataFrame:
    return heading_listing(spark, _landed(spark, folder))


# -- star --------------------------------------------------------------------------------


def dim_date_build(spark: SparkSession, folder: str) -> DataFrame:
    return _w(spark, folder).dim_date


def dim_location_build(spark: SparkSession, folder: str) -> DataFrame:
    return _w(spark, folder).dim_location


def dim_indicator_build(spark: SparkSession, folder: str) -> DataFrame:
    return _w(spark, folder).dim_indicator


def population_fact_build(spark: SparkSession, folder: str) -> DataFrame:
    return _w(spark, folder).population_fact


def unit_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return _w(spark, folder).unit_pivot


def activity_fact_build(spark: SparkSession, folder: str) -> DataFrame:
    return _w(spark, folder).activity_fact


def unresolved_location_codes(spark: SparkSession, folder: str) -> DataFrame:
    w = _w(spark, folder)
    codes = w.dim_location.select("source_location_code")
    pivot = w.unit_pivot.join(codes, "source_location_code", "left_anti")
    return pivot.groupBy("source_location_code").agg(
        F.count(F.lit(1)).alias("observations"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    )


def series_date_gaps(spark: SparkSession, folder: str) -> DataFrame:
    gaps = marts.series_date_gaps(_w(spark, folder).activity_fact)
    return gaps.select("location_key", "indicator_key", "gap_start", "gap_end", F.col("days_between").cast("int"))


def weekly_series_spacing(spark: SparkSession, folder: str) -> DataFrame:
    w = _w(spark, folder)
    gaps = marts.weekly_series_spacing(w.activity_fact, w.dim_indicator)
    return gaps.select("location_key", "indicator_key", "gap_start", "gap_end", F.col("days_between").cast("int"))


def activity_star_view(spark: SparkSession, folder: str) -> DataFrame:
    w = _w(spark, folder)
    dates = w.dim_date.select("date_key", "year_month")
    locations = w.dim_location.select("location_key", "source_location_code", "location_name", "region")
    indicators = w.dim_indicator.select("indicator_key", "indicator_code", "indicator_name", "measure_semantics")
    star = (
        w.activity_fact.join(dates, "date_key")
        .join(locations, "location_key")
        .join(F.broadcast(indicators), "indicator_key")
    )
    return star.select(
        "date_key",
        "location_key",
        "indicator_key",
        "event_date",
        "reported_value",
        "reported_per_100k",
        "rate_variance_pct",
        "year_month",
        "source_location_code",
        "location_name",
        "region",
        "indicator_code",
        "indicator_name",
        "measure_semantics",
    )


# -- marts -------------------------------------------------------------------------------


def monthly_activity_mart(spark: SparkSession, folder: str) -> DataFrame:
    return _w(spark, folder).monthly_mart


def peak_pressure_mart(spark: SparkSession, folder: str) -> DataFrame:
    return _w(spark, folder).peak_mart


def location_coverage_mart(spark: SparkSession, folder: str) -> DataFrame:
    return _w(spark, folder).coverage_mart


def rate_reconciliation_mart(spark: SparkSession, folder: str) -> DataFrame:
    return _w(spark, folder).reconciliation_mart


def rate_reconciliation_approx(spark: SparkSession, folder: str) -> DataFrame:
    w = _w(spark, folder)
    return marts.approx_rate_reconciliation(w.activity_fact, w.dim_location, w.dim_indicator)


# -- reports -----------------------------------------------------------------------------


def default_focus(spark: SparkSession, folder: str) -> str | None:
    """The location code with the most fact rows: the report's default focus."""
    w = _w(spark, folder)
    return reports.busiest_location(w.activity_fact, w.dim_location)


def default_codes(spark: SparkSession, folder: str) -> list[str]:
    """Codes of the three first location names of the peak mart: the default comparison."""
    return reports.first_named_codes(_w(spark, folder).peak_mart, 3)


def coverage_listing(spark: SparkSession, folder: str, indicator: str = C.ReportDefaults.indicator) -> DataFrame:
    return reports.coverage_listing(_w(spark, folder).coverage_mart, indicator)


def indicator_member_list(spark: SparkSession, folder: str) -> DataFrame:
    return reports.indicator_member_list(_w(spark, folder).dim_indicator)


def reporting_location_list(spark: SparkSession, folder: str) -> DataFrame:
    return reports.reporting_location_list(_w(spark, folder).peak_mart)


def headline_stats(spark: SparkSession, folder: str) -> DataFrame:
    return reports.headline_stats(_w(spark, folder).activity_fact)


def variance_bands(spark: SparkSession, folder: str) -> DataFrame:
    return reports.variance_bands(_w(spark, folder).activity_fact, C.ReportDefaults.variance_edges)


def denominator_findings(spark: SparkSession, folder: str, n: int = C.ReportDefaults.findings) -> DataFrame:
    return reports.denominator_findings(_w(spark, folder).reconciliation_mart, n)


def top_peaks_with_focus(
    spark: SparkSession,
    folder: str,
    indicator: str = C.ReportDefaults.indicator,
    k: int = C.ReportDefaults.top_k,
    focus: str | None = None,
) -> DataFrame:
    focus = focus if focus is not None else default_focus(spark, folder)
    return reports.top_peaks_with_focus(_w(spark, folder).peak_mart, indicator, focus, k)


def focus_monthly_series(spark: SparkSession, folder: str, focus: str | None = None) -> DataFrame:
    w = _w(spark, folder)
    focus = focus if focus is not None else default_focus(spark, folder)
    return reports.focus_monthly_series(
        w.monthly_mart, w.dim_location, focus, C.ReportDefaults.occupancy_indicators
    )


def focus_location_peaks(spark: SparkSession, folder: str, focus: str | None = None) -> DataFrame:
    focus = focus if focus is not None else default_focus(spark, folder)
    return reports.focus_location_peaks(_w(spark, folder).peak_mart, focus)


def compare_location_peaks(
    spark: SparkSession, folder: str, indicator: str = C.ReportDefaults.indicator, codes=None
) -> DataFrame:
    codes = codes if codes is not None else default_codes(spark, folder)
    return reports.compare_location_peaks(_w(spark, folder).peak_mart, indicator, codes)


def compare_location_trend(
    spark: SparkSession,
    folder: str,
    indicator: str = C.ReportDefaults.indicator,
    codes=None,
    scale: str = "per_100k",
) -> DataFrame:
    codes = codes if codes is not None else default_codes(spark, folder)
    return reports.compare_location_trend(_w(spark, folder).monthly_mart, indicator, codes, scale)


def peak_league_table(
    spark: SparkSession, folder: str, indicator: str = C.ReportDefaults.indicator, codes=None
) -> DataFrame:
    codes = codes if codes is not None else default_codes(spark, folder)
    return reports.peak_league_table(_w(spark, folder).peak_mart, indicator, codes)


def mismatch_listing(spark: SparkSession, folder: str) -> DataFrame:
    return reports.mismatch_listing(_w(spark, folder).reconciliation_mart)


def latest_quality_run(spark: SparkSession, folder: str) -> DataFrame:
    return reports.latest_quality_run(read_landed(spark, folder, "quality_log"))


def dashboard_snapshot(spark: SparkSession, folder: str, focus: str | None = None) -> DataFrame:
    """Write the static report page to a fresh folder and return the figures it shows."""
    from stockflow.plans.report_page import publish_snapshot

    return publish_snapshot(spark, _w(spark, folder), scratch_path(spark, "report-page"), focus)


def regional_monthly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly activity per region, each person counted once, with the hardest-hit location."""
    w = _w(spark, folder)
    return marts.regional_rollup(w.monthly_mart, w.dim_location, w.population_fact)


def unit_total_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Countries' own daily figures against the totals of their sub-national units."""
    w = _w(spark, folder)
    return marts.unit_total_comparison(w.activity_fact, w.dim_location, w.dim_indicator)


def pressure_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which a location's occupancy kept to at least half of its own peak."""
    w = _w(spark, folder)
    return marts.pressure_periods(w.activity_fact, w.dim_location, w.dim_indicator)


# -- provenance ----------------------------------------------------------------------------


def activity_revision_report(spark: SparkSession, folder: str) -> DataFrame:
    """How the publisher restated its own history, per location and label."""
    return revisions.revision_report(_w(spark, folder).typed_activity)


def landing_file_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed activity file from its download to the staged table."""
    w = _w(spark, folder)
    return revisions.file_lineage(w.typed_activity, w.staged_arrivals, w.ingestion_runs)


def quality_check_trend(spark: SparkSession, folder: str) -> DataFrame:
    """How each data check has fared over the runs of the quality history."""
    return check_trend(read_landed(spark, folder, "quality_log"))


# -- checks ------------------------------------------------------------------------------


def check_not_null(spark: SparkSession, folder: str, column: str = "iso_code", where: str | None = None) -> DataFrame:
    return Q.check_not_null(read_landed(spark, folder, "activity_raw"), column, where)


def check_unique(spark: SparkSession, folder: str, column: str = "alpha_3", where: str | None = None) -> DataFrame:
    return Q.check_unique(read_landed(spark, folder, "country_codes"), column, where)


def check_unique_combination(
    spark: SparkSession, folder: str, columns=("country_code", "year"), where: str | None = None
) -> DataFrame:
    return Q.check_unique_combination(read_landed(spark, folder, "population_raw"), list(columns), where)


def check_accepted_values(
    spark: SparkSession,
    folder: str,
    values=("Country", "Sub-national", "Unknown"),
    where: str | None = None,
) -> DataFrame:
    return Q.check_accepted_values(_w(spark, folder).dim_location, "location_type", list(values), where)


def check_relationships(spark: SparkSession, folder: str, where: str | None = None) -> DataFrame:
    child = read_landed(spark, folder, "population_raw")
    parent = read_landed(spark, folder, "country_codes")
    return Q.check_relationships(child, "country_code", parent, "alpha_3", where)


def check_row_count(
    spark: SparkSession, folder: str, min_rows: int | None = 100_000, max_rows: int | None = 5_000_000
) -> DataFrame:
    return Q.check_row_count(_w(spark, folder).activity_fact, min_rows, max_rows)


def check_expression(
    spark: SparkSession, folder: str, predicate: str = "metric_value >= 0", where: str | None = None
) -> DataFrame:
    return Q.check_expression(_w(spark, folder).typed_activity, predicate, where)


PADDED_CODES_SQL = """
SELECT btrim(iso_code, :space) AS code, count(*) AS padded_rows
FROM activity_raw
WHERE iso_code <> btrim(iso_code, :space)
GROUP BY btrim(iso_code, :space)
""".replace(":space", f"'{WHITE_SPACE}'")


def check_sql(spark: SparkSession, folder: str, query: str = PADDED_CODES_SQL) -> DataFrame:
    return Q.check_sql(spark, query, {"activity_raw": read_landed(spark, folder, "activity_raw")})


def check_gapless(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_gapless(_w(spark, folder).dim_date)


def check_tolerance_share(
    spark: SparkSession, folder: str, tolerance: float = 5.0, share: float = 95.0
) -> DataFrame:
    return Q.check_tolerance_share(_w(spark, folder).activity_fact, tolerance, share)


def check_new_mismatches(spark: SparkSession, folder: str, exempt=()) -> DataFrame:
    return Q.check_new_mismatches(_w(spark, folder).reconciliation_mart, list(exempt))


def check_high_water_mark(spark: SparkSession, folder: str, floor: str = "2024-08-12") -> DataFrame:
    return Q.check_high_water_mark(_w(spark, folder).activity_fact, floor)


def check_freshness(
    spark: SparkSession, folder: str, as_of: dt.datetime | None = None, days: int = 7
) -> DataFrame:
    return Q.check_freshness(_w(spark, folder).ingestion_runs, as_of, days)


def quality_suite_run(spark: SparkSession, folder: str) -> DataFrame:
    w = _w(spark, folder)
    return run_suite(spark, w.build_all(), declared_suite())


def quality_suite_summary(spark: SparkSession, folder: str) -> DataFrame:
    return run_summaries(read_landed(spark, folder, "quality_log"))


# -- files and histories ------------------------------------------------------------------


def file_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    return file_fingerprints(spark, {name: table_path(folder, name) for name in C.LANDED_TABLES})


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_profile(spark, _landed(spark, folder))


QUALITY_LOG_COLUMNS = (
    "log_seq",
    "run_id",
    "executed_at",
    "test_name",
    "model",
    "test_type",
    "severity",
    "status",
    "failing_rows",
    "duration_seconds",
    "description",
    "message",
)


def ingestion_source_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per source: how often it was fetched, how often its content changed, and when."""
    from stockflow.sources.manifest import source_summary

    return source_summary(_w(spark, folder).ingestion_runs)


# -- whole jobs --------------------------------------------------------------------------


def warehouse_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the landed feeds, then build every model from the staged tables."""
    staged = Warehouse(spark, folder, work_dir=scratch_path(spark, "staged"))
    staged.stage()
    return publish.transform(spark, folder, staged.work_dir, scratch_path(spark, "warehouse"))


def gated_publish(spark: SparkSession, folder: str) -> DataFrame:
    verdict, _ = publish.gated_publish(spark, folder, scratch_path(spark, "publication"))
    return publish.verdict_frame(spark, verdict)


def warehouse_full_build(spark: SparkSession, folder: str) -> DataFrame:
    _, counts = publish.full_build(spark, folder, scratch_path(spark, "publication"))
    return counts
