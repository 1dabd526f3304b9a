"""Each injected defect trips its check; clean data and unrelated checks stay quiet."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockflow.operators import checks as Q
from stockflow.plans.suite import declared_suite, run_suite, suite_summary
from stockflow.plans.warehouse import warehouse_for


@pytest.fixture(scope="module")
def star(spark, folders):
    w = warehouse_for(spark, folders["small"])
    return w.build_all()


def _run(spark, tables, names):
    checks = [c for c in declared_suite() if c.name in names]
    return {r["test_name"]: r for r in run_suite(spark, tables, checks).collect()}


def test_duplicate_location_row(spark, star):
    loc = star["dim_location"]
    bad = dict(star, dim_location=loc.unionByName(loc.limit(1)))
    got = _run(spark, bad, {"dim_location_key_unique", "dim_location_code_unique"})
    assert {n: r["status"] for n, r in got.items()} == {"dim_location_key_unique": "fail", "dim_location_code_unique": "fail"}
    assert _run(spark, star, {"dim_location_key_unique"})["dim_location_key_unique"]["status"] == "pass"


def test_negative_value_trips_only_its_check(spark, star):
    fact = star["fct_hospital_activity"]
    first = fact.limit(1).withColumn("reported_value", F.lit(-1.0))
    bad = dict(star, fct_hospital_activity=fact.exceptAll(fact.limit(1)).unionByName(first))
    names = {"fct_activity_value_non_negative", "dim_date_gapless", "dim_indicator_semantics",
             "fct_population_positive", "dim_location_type"}
    before = _run(spark, star, names)
    after = _run(spark, bad, names)
    assert after["fct_activity_value_non_negative"]["status"] == "fail"
    assert before["fct_activity_value_non_negative"]["status"] == "pass"
    for n in names - {"fct_activity_value_non_negative"}:
        assert after[n]["status"] == before[n]["status"]


def test_missing_parent_and_unknown_key(spark, star):
    fact = star["fct_hospital_activity"]
    moved = fact.limit(3).withColumn("location_key", F.lit(999_999))
    unknown = fact.limit(3).withColumn("location_key", F.lit(-1))
    got = _run(spark, dict(star, fct_hospital_activity=fact.unionByName(moved)), {"fct_activity_location_fk"})
    assert got["fct_activity_location_fk"]["failing_rows"] == 3
    got = _run(spark, dict(star, fct_hospital_activity=unknown), {"fct_activity_no_unknown_keys"})
    assert got["fct_activity_no_unknown_keys"]["failing_rows"] == 3


def test_deleted_day_and_bad_members(spark, star):
    cal = star["dim_date"].where(F.col("full_date") != F.lit(dt.date(2021, 6, 1)))
    assert Q.check_gapless(cal).count() == 1
    assert Q.check_gapless(star["dim_date"]).count() == 0
    ind = star["dim_indicator"].withColumn("measure_semantics", F.lit("Sometimes"))
    assert [r[0] for r in Q.check_accepted_values(ind, "measure_semantics", ["Stock (point-in-time)"]).collect()] == ["Sometimes"]
    loc = star["dim_location"].withColumn("location_type", F.lit("sub-national"))
    assert Q.check_accepted_values(loc, "location_type", ["Sub-national"]).count() == 1


def test_scale_date_and_grain_defects(spark, star):
    fact = star["fct_hospital_activity"]
    doubled = fact.where("reported_per_100k > 0").limit(1).withColumn("reported_per_100k", F.col("reported_per_100k") * 2)
    future = fact.limit(1).withColumn("event_date", F.lit(dt.date(2999, 1, 1)))
    names = {"fct_activity_rate_scales", "fct_activity_plausible_date", "fct_activity_grain"}
    got = _run(spark, dict(star, fct_hospital_activity=fact.unionByName(doubled).unionByName(future)), names)
    assert got["fct_activity_rate_scales"]["failing_rows"] == 1
    assert got["fct_activity_plausible_date"]["failing_rows"] == 1
    assert got["fct_activity_grain"]["status"] == "fail"
    pop = star["fct_population_annual"]
    got = _run(spark, dict(star, fct_population_annual=pop.unionByName(pop.limit(1))), {"fct_population_grain"})
    assert got["fct_population_grain"]["failing_rows"] == 1


def test_accepted_values_are_literals(spark):
    df = spark.createDataFrame([("O'Brien",), ("x' OR '1'='1",), (None,)], "v string")
    assert Q.check_accepted_values(df, "v", ["O'Brien"]).collect()[0][0] == "x' OR '1'='1"


def test_row_count_rules(spark):
    df = spark.range(10)
    assert Q.check_row_count(df, 10, 10).count() == 0
    assert Q.check_row_count(df, 11).first()["row_count"] == 10
    with pytest.raises(Q.CheckDefinitionError):
        Q.check_row_count(df)
    with pytest.raises(Q.CheckDefinitionError):
        Q.check_row_count(df, 1, where="id > 3")


def test_expression_null_passes_and_unique_counts_nulls(spark):
    df = spark.createDataFrame([(1.0,), (-1.0,), (None,), (None,)], "x double")
    assert Q.check_expression(df, "x >= 0").count() == 1
    dup = Q.check_unique(df, "x").collect()
    assert [(r["value"], r["occurrences"]) for r in dup] == [(None, 2)]


def test_error_is_recorded_and_does_not_stop_the_suite(spark, star):
    from stockflow.plans.suite import Check

    checks = [
        Check("broken", "dim_date", "expression", "Refers to a missing column.",
              lambda t: Q.check_expression(t["dim_date"], "no_such_column > 0")),
        Check("fine", "dim_date", "gapless", "Calendar is gapless.", lambda t: Q.check_gapless(t["dim_date"])),
        Check("warned", "dim_date", "row_count", "Too few days.", lambda t: Q.check_row_count(t["dim_date"], 10**9), severity="warn"),
    ]
    results = run_suite(spark, star, checks)
    got = {r["test_name"]: r for r in results.collect()}
    assert got["broken"]["status"] == "error" and got["broken"]["failing_rows"] == -1
    assert got["fine"]["status"] == "pass"
    s = suite_summary(results).first()
    assert (s["total"], s["passed"], s["failed"], s["warnings"], s["blocking"]) == (3, 1, 2, 1, 1)


def test_fused_counts_equal_separate_counts(spark, star):
    suite = declared_suite()
    fused = {r["test_name"]: r["failing_rows"] for r in run_suite(spark, star, suite).collect()}
    for check in suite:
        if check.violating:
            assert fused[check.name] == check.violations(star).count(), check.name


def test_fused_check_with_bad_condition_is_an_error(spark, star):
    from stockflow.plans.suite import expression

    checks = [expression("bad", "dim_date", "no_such_column > 0", "Bad."),
              expression("good", "dim_date", "date_key IS NOT NULL", "Good.")]
    got = {r["test_name"]: r for r in run_suite(spark, star, checks).collect()}
    assert got["bad"]["status"] == "error" and got["good"]["status"] == "pass"
