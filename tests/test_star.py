"""The calendar, the other dimensions and both facts on a small made-up feed."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockflow.operators import dimensions, facts, marts
from stockflow.operators.labels import with_label_attributes
from stockflow.operators.members import add_unknown_member, flag_present
from stockflow.plans.staging import LOCATION_LIST_COLUMNS

D = dt.date
BUILT = dt.datetime(2022, 1, 2, 3, 4, 5)
ICU, ICU_RATE, WEEKLY = "Daily ICU occupancy", "Daily ICU occupancy per million", "Weekly new hospital admissions"


def location(code, name, parent=None, region="R", kind="Country"):
    values = {
        "source_location_code": code, "location_name": name, "location_type": kind, "parent_iso_alpha_3": parent or code,
        "region": region, "has_population_data": True, "classification_source": "test",
    }
    return tuple(values.get(c) for c in LOCATION_LIST_COLUMNS)


@pytest.fixture(scope="module")
def star(spark):
    """AAA is listed twice, XXX reports without being listed, ZZZ is listed and silent."""
    schema = ", ".join(f"{c} {'boolean' if c == 'has_population_data' else 'string'}" for c in LOCATION_LIST_COLUMNS)
    listed = [location("ZZZ", "Last"), location("AAA", "First"), location("AAA", "Again"), location("AAA-1", "Unit", "AAA")]
    rows = [
        ("AAA", D(2020, 12, 31), ICU, 10.0, False),
        ("AAA", D(2020, 12, 31), ICU_RATE, 4.0, True),
        ("AAA", D(2021, 1, 1), ICU_RATE, 1.0, False),
        ("AAA-1", D(2021, 1, 3), WEEKLY, 7.0, False),
        ("XXX", D(2021, 1, 3), WEEKLY, 3.0, False),
    ]
    activity = with_label_attributes(
        spark.createDataFrame(
            rows,
            "source_location_code string, event_date date, source_indicator_label string, metric_value double, "
            "is_statistical_outlier boolean",
        )
    )
    people = [("AAA", "First", 2020, 5_000_000), ("QQQ", "Elsewhere", 2020, 9)]
    population = spark.createDataFrame(people, "iso_alpha_3 string, location_name string, calendar_year int, population bigint")
    dates, places = dimensions.dim_date(activity), dimensions.dim_location(spark.createDataFrame(listed, schema), activity)
    indicators, annual = dimensions.dim_indicator(activity), facts.population_fact(population, places)
    pivoted = facts.pivot_units(activity)
    fact = facts.activity_fact(pivoted, dates, places, indicators, annual, BUILT)
    return {
        "dates": dates, "places": places, "indicators": indicators, "population": annual, "pivoted": pivoted, "fact": fact.cache()
    }


def test_calendar_covers_whole_years_and_iso_week_53(star):
    dates = star["dates"]
    assert dates.count() == 366 + 365 + 1
    by_key = {r.date_key: r for r in dates.where("date_key in (20201231, 20210101, 20210104, -1)").collect()}
    for key in (20201231, 20210101):
        assert (by_key[key].iso_year, by_key[key].iso_week, by_key[key].iso_week_label) == (2020, 53, "2020-W53")
        assert by_key[key].week_start_date == D(2020, 12, 28)
    assert by_key[20210104].iso_week_label == "2021-W01" and by_key[20201231].is_month_end
    assert (by_key[20210101].day_name, by_key[20210101].iso_day_of_week, by_key[20210101].is_weekend) == ("Friday", 5, False)
    assert by_key[-1].full_date is None and by_key[-1].day_name == "Unknown"


def test_spine_of_an_empty_feed_is_empty(spark):
    assert dimensions.date_spine(spark.createDataFrame([], "event_date date")).count() == 0


def test_locations_have_dense_keys_in_code_order(star):
    rows = {r.location_key: r for r in star["places"].collect()}
    assert {k: r.source_location_code for k, r in rows.items()} == {1: "AAA", 2: "AAA", 3: "AAA-1", 4: "ZZZ", -1: "UNKNOWN"}
    assert [rows[k].reports_hospital_activity for k in (1, 2, 3, 4, -1)] == [True, True, True, False, False]
    assert rows[3].intermediate_region == "Not applicable" and rows[-1].region == "Unknown"


def test_indicators_know_stocks_from_flows(star):
    rows = {r.indicator_key: r for r in star["indicators"].collect()}
    stock, flow = rows[1], rows[2]
    assert (stock.indicator_code, stock.default_time_aggregation) == ("daily_intensive_care_occupancy", "avg")
    assert (stock.source_count_label, stock.source_rate_label) == (ICU, ICU_RATE)
    assert (flow.is_additive_over_time, flow.default_time_aggregation, flow.source_rate_label) == (True, "sum", None)
    assert rows[-1].indicator_code == "unknown"


def test_pivot_folds_units_and_leaves_a_missing_one_null(star):
    rows = {(r.source_location_code, r.event_date): r for r in star["pivoted"].collect()}
    both, rate_only = rows["AAA", D(2020, 12, 31)], rows["AAA", D(2021, 1, 1)]
    assert (both.reported_value, both.reported_per_million, both.is_statistical_outlier) == (10.0, 4.0, True)
    assert (rate_only.reported_value, rate_only.reported_per_million) == (None, 1.0) and len(rows) == 4


def test_population_has_a_row_for_every_listing(star):
    rows = sorted((r.location_key, r.source_location_code, r.population_millions) for r in star["population"].collect())
    assert rows == [(-1, "QQQ", 9e-6), (1, "AAA", 5.0), (2, "AAA", 5.0)]


def test_fact_resolves_keys_and_derives_rates(star):
    rows = {(r.date_key, r.location_key): r for r in star["fact"].collect()}
    assert set(rows) == {(20201231, 1), (20210101, 1), (20210103, 3), (20210103, -1)}
    known = rows[20201231, 1]
    assert (known.population, known.derived_per_million, known.derived_per_100k) == (5_000_000, 2.0, 0.2)
    assert (known.reported_per_100k, known.rate_variance_pct, known.is_population_unknown) == (0.4, -50.0, False)
    later = rows[20210101, 1]
    assert (later.population, later.rate_variance_pct, later.is_population_unknown) == (None, None, True)
    assert rows[20210103, -1].reported_value == 3.0 and known.warehouse_built_at == BUILT


def test_star_joins_neither_lose_nor_repeat_rows(star):
    joined = (
        star["fact"].join(star["dates"], "date_key").join(star["places"], "location_key").join(star["indicators"], "indicator_key")
    )
    assert sorted(r.location_name for r in joined.collect()) == ["First", "First", "Unit", "Unknown"]


def test_membership_flags_and_unknown_member(spark):
    left = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    found = flag_present(left, "k", spark.createDataFrame([("a",), ("a",), (None,)], "v string"), "v", "there")
    assert sorted(map(tuple, found.collect()), key=str) == [("a", True), ("b", False), (None, False)]
    assert add_unknown_member(found, {"k": "?"}).where("k = '?'").first().there is None


def test_date_gaps_ignore_repeated_dates(spark):
    dates = [D(2021, 1, 1), D(2021, 1, 2), D(2021, 1, 2), D(2021, 1, 5)]
    fact = spark.createDataFrame([(1, 1, d) for d in dates], "location_key int, indicator_key int, event_date date")
    gaps = marts.series_date_gaps(fact).collect()
    assert [(r.gap_start, r.gap_end, r.days_between) for r in gaps] == [(D(2021, 1, 2), D(2021, 1, 5), 3)]


def test_region_counts_a_unit_only_without_its_parent(spark, star):
    """A parent, its unit in a month with and without the parent, and a unit whose parent never reports."""
    rows = [
        (1, "AAA", "R", "2021-01", 2021, 10.0, 2.0), (3, "AAA-1", "R", "2021-01", 2021, 4.0, 9.0),
        (3, "AAA-1", "R", "2021-02", 2021, 5.0, 2.0), (4, "ZZZ", None, "2021-02", 2021, None, None),
        (1, "AAA", "R", "2021-02", 2021, None, 2.0),
    ]
    monthly = spark.createDataFrame(
        [(*r, "x") for r in rows],
        "location_key int, source_location_code string, region string, year_month string, calendar_year bigint, "
        "monthly_value double, monthly_per_100k double, indicator_code string",
    )
    people = spark.createDataFrame([(1, 2021, 500_000), (4, 2021, 7)], "location_key int, calendar_year int, population bigint")
    got = {(r.region, r.year_month): tuple(r)[3:] for r in marts.regional_rollup(monthly, star["places"], people).collect()}
    assert got == {
        ("R", "2021-01"): (1, 10.0, 1, 500_000, 2.0, "AAA"),
        ("R", "2021-02"): (2, 5.0, 0, None, None, "AAA"),
        ("Unclassified", "2021-02"): (1, None, 0, None, None, None),
    }


def test_units_against_their_parent_and_periods_of_pressure(spark, star):
    days = [(1, D(2021, 1, d), v, False) for d, v in ((1, 10.0), (2, 4.0), (3, 5.0), (9, 6.0), (20, 9.0))]
    rows = [*days, (3, D(2021, 1, 2), 3.0, False), (3, D(2021, 1, 8), 1.0, False), (1, D(2021, 1, 21), 99.0, True)]
    fact = spark.createDataFrame(
        [(*r, 1) for r in rows],
        "location_key int, event_date date, reported_value double, is_statistical_outlier boolean, indicator_key int",
    )
    total = marts.unit_total_comparison(fact, star["places"], star["indicators"]).collect()
    assert [tuple(r)[2:] for r in total] == [(D(2021, 1, 2), 4.0, 3.0, 1, 1, True, -25.0)]
    periods = marts.pressure_periods(fact, star["places"], star["indicators"]).where("location_key = 1")
    found = [tuple(r)[4:] for r in periods.orderBy("start_date").collect()]
    assert found == [
        (D(2021, 1, 1), D(2021, 1, 1), 1, 10.0, D(2021, 1, 1), False),
        (D(2021, 1, 3), D(2021, 1, 9), 2, 6.0, D(2021, 1, 9), False),
        (D(2021, 1, 20), D(2021, 1, 21), 2, 99.0, D(2021, 1, 21), True),
    ]


def test_coverage_counts_days_across_bitmaps(spark, star):
    """Dates before 1970 and more than ninety years apart, one of them twice."""
    dates = [D(1950, 1, 1), D(1950, 1, 2), D(1950, 1, 2), D(2050, 6, 1)]
    fact = spark.createDataFrame([(1, 1, d, False) for d in dates], "location_key int, indicator_key int, event_date date, is_population_unknown boolean")
    row = marts.coverage_grades(fact, star["places"], star["indicators"]).first()
    assert (row.days_reported, row.days_behind_dataset, row.coverage_grade) == (3, 0, "Sparse")
    assert marts.coverage_grades(fact.where(F.lit(False)), star["places"], star["indicators"]).count() == 0
