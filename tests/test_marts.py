"""Peaks, coverage grades, rates and rollups on small hand-computed facts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockflow.operators import marts
from stockflow.operators.facts import FACT_COLUMNS, derive_rates

D = dt.date


def _dims(spark):
    loc = spark.createDataFrame(
        [(1, "L1", "One", "L1", "R", "S", "Country", True), (-1, "UNKNOWN", "Unknown", None, "Unknown", "Unknown", "Unknown", False)],
        "location_key int, source_location_code string, location_name string, iso_alpha_3 string, region string, sub_region string, location_type string, has_population_data boolean",
    )
    ind = spark.createDataFrame(
        [
            (1, "daily_x", "Daily X", "All hospital", "Occupancy", "Daily", "Stock (point-in-time)", False),
            (2, "weekly_y", "Weekly Y", "All hospital", "New admissions", "Weekly", "Flow (period total)", True),
        ],
        "indicator_key int, indicator_code string, indicator_name string, care_setting string, metric_type string, reporting_frequency string, measure_semantics string, is_additive_over_time boolean",
    )
    return loc, ind


def _fact(spark, rows):
    """rows: (location_key, indicator_key, date, value, per_100k, derived_per_100k)."""
    full = [
        (int(d.strftime("%Y%m%d")), lk, ik, d, v, None if r is None else r * 10, r, 1000, None, dv, None, False, False, None)
        for lk, ik, d, v, r, dv in rows
    ]
    schema = (
        "date_key int, location_key int, indicator_key int, event_date date, reported_value double, "
        "reported_per_million double, reported_per_100k double, population bigint, derived_per_million double, "
        "derived_per_100k double, rate_variance_pct double, is_statistical_outlier boolean, "
        "is_population_unknown boolean, warehouse_built_at timestamp"
    )
    return spark.createDataFrame(full, schema).select(*FACT_COLUMNS)


def test_peaks_ties_nulls_and_missing_rates(spark):
    loc, ind = _dims(spark)
    fact = _fact(
        spark,
        [
            (1, 1, D(2021, 1, 3), 5.0, 1.0, 0.9),
            (1, 1, D(2021, 1, 2), 5.0, None, None),  # tied value: the earlier date wins
            (1, 1, D(2021, 1, 4), None, 2.0, 2.2),  # rate peak on its own row
            (1, 2, D(2021, 1, 10), 3.0, None, None),  # no rate at all
            (1, 2, D(2021, 1, 3), 1.0, None, None),
        ],
    )
    got = {r["indicator_key"]: r for r in marts.peak_pressure(fact, loc, ind).collect()}
    a, b = got[1], got[2]
    assert (a["peak_value"], a["peak_value_date"]) == (5.0, D(2021, 1, 2))
    assert (a["peak_per_100k"], a["peak_per_100k_date"], a["peak_derived_per_100k"]) == (2.0, D(2021, 1, 4), 2.2)
    assert (a["days_observed"], a["mean_value"], a["mean_per_100k"]) == (3, 5.0, 1.5)
    assert (b["peak_per_100k"], b["peak_per_100k_date"]) == (None, D(2021, 1, 3))


@pytest.mark.parametrize(
    "days, span, freq, grade",
    [(12, 100, 2, "Complete"), (11, 100, 2, "Sparse"), (95, 100, 1, "Complete"), (70, 100, 1, "Partial"),
     (69, 100, 1, "Sparse"), (100, 100, 2, "Complete")],
)
def test_coverage_grade_boundaries(spark, days, span, freq, grade):
    loc, ind = _dims(spark)
    start = D(2021, 1, 1)
    dates = [start + dt.timedelta(days=i) for i in range(days - 1)] + [start + dt.timedelta(days=span - 1)]
    fact = _fact(spark, [(1, freq, d, 1.0, 1.0, 1.0) for d in dates])
    row = marts.coverage_grades(fact, loc, ind).first()
    assert (row["days_reported"], row["days_in_span"], row["coverage_grade"]) == (days, span, grade)
    assert row["days_behind_dataset"] == 0


def test_monthly_flows_sum_and_stocks_average(spark):
    loc, ind = _dims(spark)
    cal = spark.createDataFrame(
        [(20210103, "2021-01", D(2021, 1, 1), 2021), (20210110, "2021-01", D(2021, 1, 1), 2021)],
        "date_key int, year_month string, month_start_date date, calendar_year bigint",
    )
    fact = _fact(spark, [(1, 1, D(2021, 1, 3), 4.0, 1.0, None), (1, 1, D(2021, 1, 10), 6.0, None, None),
                         (1, 2, D(2021, 1, 3), 4.0, 1.0, None), (1, 2, D(2021, 1, 10), 6.0, 3.0, None)])
    got = {r["indicator_key"]: r for r in marts.monthly_rollup(fact, cal, loc, ind).collect()}
    stock, flow = got[1], got[2]
    assert (stock["monthly_value"], stock["total_value"], stock["monthly_per_100k"]) == (5.0, None, 1.0)
    assert (flow["monthly_value"], flow["total_value"], flow["monthly_per_100k"]) == (10.0, 10.0, 4.0)
    assert stock["days_observed"] == 2 and stock["avg_derived_per_100k"] is None


def test_derived_rates(spark):
    df = spark.createDataFrame([(50.0, 100.0, 1_000_000), (50.0, 0.0, 1_000_000), (50.0, 100.0, 0), (50.0, 100.0, None)],
                               "v double, r double, p bigint")
    got = df.select(*[c.alias(n) for n, c in derive_rates(F.col("v"), F.col("r"), F.col("p")).items()]).collect()
    assert got[0]["derived_per_million"] == 50.0 and got[0]["rate_variance_pct"] == pytest.approx(-50.0)
    assert got[0]["reported_per_100k"] == 10.0 and got[0]["derived_per_100k"] == 5.0
    assert got[1]["rate_variance_pct"] is None and got[1]["derived_per_million"] == 50.0
    assert got[2]["derived_per_million"] is None and got[3]["derived_per_100k"] is None


def test_reconciliation_grades(spark):
    loc, ind = _dims(spark)
    rows = []
    for ik, variance in ((1, 1.5), (2, -30.0)):
        for day in range(4):
            v = 100.0 * (1 + variance / 100)
            rows.append((int(f"2021010{day + 1}"), 1, ik, D(2021, 1, day + 1), v, 100.0, 10.0, 1_000_000, v, v / 10, variance, False, False, None))
    schema = _fact(spark, []).schema
    fact = spark.createDataFrame(rows, schema)
    got = {r["indicator_key"]: r for r in marts.rate_reconciliation(fact, loc, ind).collect()}
    assert got[1]["denominator_agreement"] == "Aligned" and got[1]["pct_within_5pct"] == 100.0
    assert got[2]["denominator_agreement"] == "Definitional mismatch" and got[2]["rows_over_5pct"] == 4
    assert got[2]["publisher_implied_population"] == 700000.0 and got[2]["reference_population"] == 1000000.0
