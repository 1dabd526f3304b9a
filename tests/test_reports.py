"""Report queries and fact checks on small made-up marts with ties and NULLs."""

import datetime as dt

from stockflow.operators import checks, reports
from stockflow.operators.outliers import approx_mad_scores

D = dt.date
PEAKS = (
    "location_key int, location_name string, source_location_code string, region string, indicator_code string, "
    "indicator_name string, care_setting string, peak_value double, peak_value_date date, peak_per_100k double, "
    "peak_per_100k_date date, mean_per_100k double, days_observed bigint, first_observed_date date, last_observed_date date"
)


def peaks(spark):
    day = D(2021, 1, 1)
    rows = [("B", 5.0), ("A", 5.0), ("C", 9.0), ("D", None), ("E", 1.0), ("F", 2.0)]
    rows = [(k, f"Name {c}", c, "R", "x", "X", "ICU", 1.0, day, v, day, v, 3, day, day) for k, (c, v) in enumerate(rows, 1)]
    return spark.createDataFrame([*rows, (7, "Name E", "E", "R", "y", "Y", "ICU", 1.0, day, 7.0, day, 7.0, 3, day, day)], PEAKS)


def pairs(df, *columns):
    return [tuple(r[c] for c in columns) for r in df.orderBy(columns[0]).collect()]


def test_top_peaks_keep_the_focus_at_its_rank(spark):
    wanted = [(1, "C", 5), (2, "A", 5)]
    for focus, more in (("E", [(5, "E", 5)]), ("A", []), ("B", [(3, "B", 5)]), ("D", []), (None, [])):
        top = reports.top_peaks_with_focus(peaks(spark), "x", focus, k=2)
        assert pairs(top, "rank", "source_location_code", "ranked_total") == wanted + more


def test_league_table_and_chosen_locations(spark):
    table = pairs(reports.peak_league_table(peaks(spark), "x", ["B"]), "position", "source_location_code", "selected")
    assert table == [(1, "C", False), (2, "A", False), (3, "B", True), (4, "F", False), (5, "E", False)]
    chosen = reports.compare_location_peaks(peaks(spark), "x", ["B", "D", "A"])
    assert pairs(chosen, "position", "source_location_code") == [(1, "A"), (2, "B"), (3, "D")]
    assert pairs(reports.focus_location_peaks(peaks(spark), "E"), "indicator_name", "peak_per_100k") == [("X", 1.0), ("Y", 7.0)]
    names = reports.reporting_location_list(peaks(spark))
    assert pairs(names, "position", "source_location_code") == list(enumerate("ABCDEF", 1))


def test_monthly_series_of_focus_and_chosen_locations(spark):
    rows = [("A", "x", "2021-01", 3.0, 1.0), ("A", "x", "2021-02", 3.0, 2.0), ("A", "y", "2021-01", None, 5.0), ("B", "x", "2021-01", 8.0, 4.0)]
    monthly = spark.createDataFrame(
        [(*r, "Name", D(2021, 1, 1), 9.0, 4) for r in rows],
        "source_location_code string, indicator_code string, year_month string, monthly_per_100k double, monthly_value double, "
        "location_name string, month_start_date date, max_per_100k double, days_observed bigint",
    )
    places = spark.createDataFrame([("A", "Land")], "source_location_code string, location_name string")
    focus = reports.focus_monthly_series(monthly, places, "A", ["x", "y"]).orderBy("indicator_code", "year_month").collect()
    assert [(r.indicator_code, r.location_name, r.is_peak_month) for r in focus] == [("x", "Land", True), ("x", "Land", False), ("y", "Land", True)]
    for scale, wanted in (("per_100k", [3.0, 3.0]), ("count", [1.0, 2.0])):
        trend = reports.compare_location_trend(monthly, "x", ["A"], scale)
        assert sorted(r.value for r in trend.collect()) == wanted


def small_fact(spark):
    rows = [(1, 1, D(2021, 1, 1), -1.0), (1, 2, D(2021, 1, 3), 5.0), (-1, 1, D(2021, 1, 2), 5.5), (1, 1, D(2021, 1, 4), None), (2, 1, D(2021, 1, 1), -50.0)]
    return spark.createDataFrame(
        [(*r, dt.datetime(2022, 1, 1)) for r in rows],
        "location_key int, indicator_key int, event_date date, rate_variance_pct double, warehouse_built_at timestamp",
    )


def test_headline_figures_and_variance_bands(spark):
    assert tuple(reports.headline_stats(small_fact(spark)).first()) == (5, 3, 2, D(2021, 1, 1), D(2021, 1, 4), dt.datetime(2022, 1, 1))
    assert reports.headline_stats(small_fact(spark).limit(0)).first().fact_rows == 0
    bands = pairs(reports.variance_bands(small_fact(spark)), "band_order", "band", "rows_in_band", "pct_of_rows")
    assert bands == [(1, "Within 1%", 1, 25.0), (2, "1% to 5%", 1, 25.0), (3, "5% to 10%", 1, 25.0), (4, "Over 10%", 1, 25.0)]


def test_denominator_listings(spark):
    rows = [
        ("One", "A", "x", "Aligned", 1.0), ("One", "A", "y", "Definitional mismatch", -20.0), ("One", "A", "z", "Definitional mismatch", -40.0),
        ("Two", "B", "x", "Vintage difference", 30.0), ("Two", "B", "y", "Definitional mismatch", 12.0),
    ]
    recon = spark.createDataFrame(
        [(k, *r, 100, 90, 7) for k, r in enumerate(rows)],
        "location_key int, location_name string, source_location_code string, indicator_code string, denominator_agreement string, "
        "median_variance_pct double, publisher_implied_population bigint, reference_population bigint, rows_compared bigint",
    )
    recon = recon.selectExpr("*", "upper(indicator_code) indicator_name")
    worst = pairs(reports.denominator_findings(recon, 2), "position", "location_name", "median_variance_pct", "rows_compared")
    assert worst == [(1, "One", -30.0, 14), (2, "Two", 30.0, 7)]
    listed = pairs(reports.mismatch_listing(recon), "position", "source_location_code", "median_variance_pct")
    assert listed == [(1, "A", -40.0), (2, "B", 30.0), (3, "A", -20.0), (4, "B", 12.0)]
    assert pairs(checks.check_new_mismatches(recon, ["A"]), "location_name", "median_variance_pct") == [("Two", 12.0)]


def test_coverage_and_indicator_listings(spark):
    rows = [(1, "B", 50.0, "x"), (2, "A", 50.0, "x"), (3, "C", 99.5, "x"), (4, "D", 100.0, "y")]
    coverage = spark.createDataFrame(rows, "location_key int, source_location_code string, reporting_completeness_pct double, indicator_code string")
    coverage = coverage.selectExpr(
        "*", "'n' location_name", "'i' indicator_name", "current_date() first_observed_date", "current_date() last_observed_date",
        "1L days_reported", "'Sparse' coverage_grade",
    )
    assert pairs(reports.coverage_listing(coverage, "x"), "position", "source_location_code") == [(1, "C"), (2, "A"), (3, "B")]
    members = spark.createDataFrame([(2, "b", "Alpha"), (1, "a", "Beta"), (-1, "unknown", "Unknown")], "indicator_key int, indicator_code string, indicator_name string")
    members = members.selectExpr("*", "'s' measure_semantics", "'avg' default_time_aggregation")
    assert pairs(reports.indicator_member_list(members), "position", "indicator_code") == [(1, "b"), (2, "a")]


def test_fact_checks(spark):
    fact = small_fact(spark)
    assert [r[0] for r in checks.check_tolerance_share(fact, 5.0, 60.0).collect()] == [50.0]
    assert checks.check_tolerance_share(fact, 5.0, 50.0).count() == 0
    assert [r[0] for r in checks.check_high_water_mark(fact, "2021-01-05").collect()] == [D(2021, 1, 4)]
    assert checks.check_high_water_mark(fact, "2021-01-04").count() == checks.check_high_water_mark(fact.limit(0), "2021-01-04").count() == 0


def test_listed_outliers_have_a_score(spark):
    """Of the middle deviations 0 and 1 the second is reported."""
    values = spark.createDataFrame([("s", v) for v in (7.0, 7.0, 8.0, 1000.0)], "k string, v double")
    top = approx_mad_scores(values, "v", ["k"]).orderBy("v", ascending=False).first()
    assert top["mad"] == 1.0 and top["score"] > 600
