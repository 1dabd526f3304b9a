"""The declared quality suite: 29 checks over the staged tables, star and marts.

Each check yields a DataFrame of violations; only its row count reaches the
driver.  A check that cannot run is recorded as an error and does not stop
the others.  Volume checks (row counts, tolerance share, high-water mark)
can be skipped for small samples.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.config import SuiteSettings
from stockflow.operators import checks as Q

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Check:
    """One declared check.

    ``violations`` builds the DataFrame of violating rows.  A row-level
    check also states ``violating``: a SQL condition true exactly on its
    violating rows of ``model``, which lets the suite count several such
    checks of one table in a single aggregate pass.
    """

    name: str
    model: str
    test_type: str
    description: str
    violations: Callable[[Tables], DataFrame]
    severity: str = "error"
    volume: bool = False
    violating: str | None = None


def not_null(name: str, model: str, column: str, description: str, where: str | None = None) -> Check:
    condition = f"({column}) IS NULL" + (f" AND ({where})" if where else "")
    return Check(name, model, "not_null", description,
                 lambda t: Q.check_not_null(t[model], column, where), violating=condition)


def expression(name: str, model: str, predicate: str, description: str, where: str | None = None) -> Check:
    condition = f"NOT ({predicate})" + (f" AND ({where})" if where else "")
    return Check(name, model, "expression", description,
                 lambda t: Q.check_expression(t[model], predicate, where), violating=condition)


def declared_suite(s: SuiteSettings = SuiteSettings()) -> list[Check]:
    """The suite over the warehouse models, parameterised by ``s``."""
    fact, loc, ind, cal = "fct_hospital_activity", "dim_location", "dim_indicator", "dim_date"
    pop, cov, rec = "fct_population_annual", "mart_location_coverage", "mart_rate_reconciliation"
    return [
        Check("dim_date_key_unique", cal, "unique", "Date dim key unique.",
              lambda t: Q.check_unique(t[cal], "date_key")),
        not_null("dim_date_full_date_not_null", cal, "full_date", "Date dim full date present except on Unknown.",
                 "date_key <> -1"),
        Check("dim_location_key_unique", loc, "unique", "Location dim key unique.",
              lambda t: Q.check_unique(t[loc], "location_key")),
        Check("dim_location_code_unique", loc, "unique", "Location dim code unique.",
              lambda t: Q.check_unique(t[loc], "source_location_code")),
        Check("dim_indicator_key_unique", ind, "unique", "Indicator dim key unique.",
              lambda t: Q.check_unique(t[ind], "indicator_key")),
        Check("dim_indicator_code_unique", ind, "unique", "Indicator dim code unique.",
              lambda t: Q.check_unique(t[ind], "indicator_code")),
        Check("fct_activity_grain", fact, "unique_combination", "One activity row per date, location and indicator.",
              lambda t: Q.check_unique_combination(t[fact], ["date_key", "location_key", "indicator_key"])),
        Check("fct_population_grain", pop, "unique_combination", "One population row per location and year.",
              lambda t: Q.check_unique_combination(t[pop], ["location_key", "calendar_year"])),
        Check("fct_activity_date_fk", fact, "relationships", "Activity dates exist in the calendar.",
              lambda t: Q.check_relationships(t[fact], "date_key", t[cal], "date_key")),
        Check("fct_activity_location_fk", fact, "relationships", "Activity locations exist in the location dim.",
              lambda t: Q.check_relationships(t[fact], "location_key", t[loc], "location_key")),
        Check("fct_activity_indicator_fk", fact, "relationships", "Activity indicators exist in the indicator dim.",
              lambda t: Q.check_relationships(t[fact], "indicator_key", t[ind], "indicator_key")),
        Check("fct_population_location_fk", pop, "relationships", "Population locations exist in the location dim.",
              lambda t: Q.check_relationships(t[pop], "location_key", t[loc], "location_key")),
        Check("dim_indicator_semantics", ind, "accepted_values", "Measure semantics are stock, flow or Unknown.",
              lambda t: Q.check_accepted_values(t[ind], "measure_semantics", s.accepted_semantics)),
        Check("dim_indicator_care_setting", ind, "accepted_values", "Care settings are known.",
              lambda t: Q.check_accepted_values(t[ind], "care_setting", s.accepted_care_settings)),
        Check("dim_location_type", loc, "accepted_values", "Location types are known.",
              lambda t: Q.check_accepted_values(t[loc], "location_type", s.accepted_location_types)),
        Check("coverage_grade_values", cov, "accepted_values", "Coverage grades are known.",
              lambda t: Q.check_accepted_values(t[cov], "coverage_grade", s.accepted_grades)),
        expression("fct_activity_no_unknown_keys", fact, "date_key <> -1 AND location_key <> -1 AND indicator_key <> -1",
                   "No activity row falls to an Unknown key."),
        expression("dim_location_reporting_classified", loc, "region IS NOT NULL",
                   "Reporting locations have a region.", "reports_hospital_activity"),
        expression("fct_activity_value_non_negative", fact, "reported_value >= 0", "Reported values are not negative."),
        expression("fct_population_positive", pop, "population > 0", "Populations are positive."),
        expression("fct_activity_rate_scales", fact, "abs(reported_per_100k * 10 - reported_per_million) < 1e-9",
                   "Per-100k is per-million over ten."),
        expression("fct_activity_plausible_date", fact,
                   f"event_date BETWEEN DATE'{s.earliest_date}' AND current_date()",
                   "Dates lie between the first day and today."),
        Check("fct_activity_row_count", fact, "row_count", "Activity fact volume is plausible.",
              lambda t: Q.check_row_count(t[fact], s.fact_min_rows, s.fact_max_rows), volume=True),
        Check("dim_location_row_count", loc, "row_count", "Enough locations are listed.",
              lambda t: Q.check_row_count(t[loc], s.min_locations), volume=True),
        Check("dim_date_gapless", cal, "gapless", "The calendar has every day of its span.",
              lambda t: Q.check_gapless(t[cal])),
        Check("fct_activity_rate_tolerance", fact, "tolerance_share", "Published and derived rates mostly agree.",
              lambda t: Q.check_tolerance_share(t[fact], s.tolerance_pct, s.tolerance_share), volume=True),
        Check("mart_reconciliation_new_mismatches", rec, "new_mismatches", "No new definitional mismatches.",
              lambda t: Q.check_new_mismatches(t[rec], s.exempt_mismatches), severity="warn"),
        Check("fct_activity_high_water_mark", fact, "high_water_mark", "The fact reaches its known latest date.",
              lambda t: Q.check_high_water_mark(t[fact], s.high_water_mark), volume=True),
        Check("meta_ingestion_freshness", "meta_ingestion_runs", "freshness", "Every source was fetched recently.",
              lambda t: Q.check_freshness(t["meta_ingestion_runs"], None, s.freshness_days), severity="warn"),
    ]


RESULT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType(), False),
        T.StructField("executed_at", T.StringType(), False),
        T.StructField("test_name", T.StringType(), False),
        T.StructField("model", T.StringType(), False),
        T.StructField("test_type", T.StringType(), False),
        T.StructField("severity", T.StringType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("failing_rows", T.LongType(), False),
        T.StructField("duration_seconds", T.DoubleType(), False),
        T.StructField("description", T.StringType(), False),
        T.StructField("message", T.StringType(), False),
    ]
)


def _fused_counts(tables: Tables, checks: list[Check]) -> dict[str, int]:
    """Violation counts of row-level checks, one aggregate pass per table.

    A check whose condition does not analyse is left out, and if a fused
    pass fails at run time its checks are left out too; both then run on
    their own, so an error stays with its check.
    """
    counts: dict[str, int] = {}
    by_model: dict[str, list[Check]] = {}
    for c in checks:
        if c.violating and c.model in tables:
            by_model.setdefault(c.model, []).append(c)
    for model, group in by_model.items():
        df = tables[model]
        usable = []
        for c in group:
            try:
                df.select(F.count_if(F.expr(c.violating))).schema
                usable.append(c)
            except Exception:
                continue
        if not usable:
            continue
        try:
            row = df.agg(*[F.count_if(F.expr(c.violating)).alias(f"c{i}") for i, c in enumerate(usable)]).first()
        except Exception:
            continue
        counts.update({c.name: int(row[f"c{i}"]) for i, c in enumerate(usable)})
    return counts


def run_suite(
    spark: SparkSession,
    tables: Tables,
    suite: list[Check] | None = None,
    run_id: str | None = None,
    full_volume: bool = True,
) -> DataFrame:
    """Evaluate every check into one result row: pass, fail or error.

    Row-level checks of one table share a single aggregate pass; their
    duration is that pass's time divided among them.
    """
    run_id = run_id or str(uuid.uuid4())
    checks = [c for c in (suite if suite is not None else declared_suite()) if full_volume or not c.volume]
    start = time.perf_counter()
    fused = _fused_counts(tables, checks)
    fused_share = (time.perf_counter() - start) / max(len(fused), 1)
    rows = []
    for check in checks:
        at = dt.datetime.now(dt.timezone.utc).isoformat()
        start = time.perf_counter()
        try:
            failing = fused[check.name] if check.name in fused else check.violations(tables).count()
            status, message = ("pass", "") if failing == 0 else ("fail", f"{failing} failing rows")
        except Exception as exc:
            failing, status, message = -1, "error", f"{type(exc).__name__}: {exc}"
        took = fused_share if check.name in fused else time.perf_counter() - start
        rows.append(
            (run_id, at, check.name, check.model, check.test_type, check.severity or "error",
             status, int(failing), round(took, 4), check.description, message)
        )
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def suite_summary(results: DataFrame) -> DataFrame:
    """One row: total, passed, failed, warnings and blocking counts of a result table."""
    status, severity = F.col("status"), F.col("severity")
    return results.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(status == "pass").alias("passed"),
        F.count_if(~status.eqNullSafe("pass")).alias("failed"),
        F.count_if(~status.eqNullSafe("pass") & severity.eqNullSafe("warn")).alias("warnings"),
        F.count_if(~status.eqNullSafe("pass") & F.coalesce(severity, F.lit("error")).eqNullSafe("error")).alias(
            "blocking"
        ),
    )


def run_summaries(history: DataFrame) -> DataFrame:
    """Per stored run: first and last execution time, counts, and whether it may publish."""
    status, severity = F.col("status"), F.col("severity")
    failed = ~status.eqNullSafe("pass")
    at = F.col("executed_at").try_cast("timestamp")
    return history.groupBy("run_id").agg(
        F.min(at).alias("first_executed_at"),
        F.max(at).alias("last_executed_at"),
        F.count(F.lit(1)).alias("total"),
        F.count_if(status.eqNullSafe("pass")).alias("passed"),
        F.count_if(failed).alias("failed"),
        F.count_if(failed & severity.eqNullSafe("warn")).alias("warnings"),
        F.count_if(failed & F.coalesce(severity, F.lit("error")).eqNullSafe("error")).alias("blocking"),
    ).withColumn("may_publish", F.col("blocking") == 0)
