"""Approximate medians stay within their stated margins; the stage audit adds up."""

import bisect

import pytest

from stockflow.operators.outliers import approx_mad_scores
from stockflow.plans import queries as q


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_approx_outliers_within_margin(spark, folders, folder):
    path = folders[folder]
    exact = q.mad_scores(q._w(spark, path).deduped_activity, "metric_value", q.SERIES_KEY)
    key = ["source_location_code", "event_date", "source_indicator_label"]
    scores = {tuple(r[k] for k in key): r["score"] for r in exact.where("score IS NOT NULL").collect()}
    listed = {tuple(r[k] for k in key) for r in q.outlier_flags_approx(spark, path).collect()}
    for k, s in scores.items():
        if s > 11:
            assert k in listed
        if s <= 9:
            assert k not in listed


def _rank_ok(values, got, rounded=False):
    vs = sorted(round(v) if rounded else v for v in values)
    n = len(vs)
    lo, hi = bisect.bisect_left(vs, got), bisect.bisect_right(vs, got) - 1
    assert lo <= hi, "value is not one of the inputs"
    mid = (n - 1) / 2
    allowed = max(1.0, 0.01 * n)
    assert min(abs(r - mid) for r in (lo, hi)) <= allowed or lo <= mid <= hi


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_approx_reconciliation_rank_error(spark, folders, folder):
    path = folders[folder]
    fact = q.activity_fact_build(spark, path).where("rate_variance_pct IS NOT NULL AND reported_per_million > 0").toPandas()
    fact["implied"] = fact["reported_value"] / (fact["reported_per_million"] / 1e6)
    groups = {k: g for k, g in fact.groupby(["location_key", "indicator_key"])}
    exact = {(r["location_key"], r["indicator_key"]): r for r in q.rate_reconciliation_mart(spark, path).collect()}
    approx = {(r["location_key"], r["indicator_key"]): r for r in q.rate_reconciliation_approx(spark, path).collect()}
    assert set(exact) == set(approx)
    for k, a in approx.items():
        e, g = exact[k], groups[k]
        for col in ("rows_compared", "mean_variance_pct", "min_variance_pct", "max_variance_pct", "rows_over_5pct"):
            assert a[col] == pytest.approx(e[col])
        _rank_ok(g["rate_variance_pct"].tolist(), a["median_variance_pct"])
        _rank_ok(g["implied"].tolist(), a["publisher_implied_population"], rounded=True)
        _rank_ok(g["population"].astype(float).tolist(), a["reference_population"], rounded=True)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_stage_audit_adds_up(spark, folders, folder):
    rows = {r["source_name"]: r for r in q.stage_audit(spark, folders[folder]).collect()}
    assert set(rows) == {"hospital_activity", "country_codes", "population", "location_overrides"}
    for r in rows.values():
        assert r["rows_in"] == r["nulls_dropped"] + r["duplicates_dropped"] + r["rows_out"]
        assert r["rows_rejected"] == r["rows_in"] - r["rows_out"]
    staged = q.stage_activity(spark, folders[folder])
    assert rows["hospital_activity"]["outliers_flagged"] == staged.where("is_statistical_outlier").count()
    assert rows["hospital_activity"]["rows_out"] == staged.count()


def test_sketch_medians_are_input_values(spark):
    """Series of an even length too: the median is one of the two middle values, not their mean."""
    rows = [("even", v) for v in (1.0, 2.0, 4.0, 9.0)] + [("pair", v) for v in (5.0, 8.0)] + [("one", 3.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {(r["k"], r["series_median"], r["mad"]) for r in approx_mad_scores(df, "v", ["k"]).collect()}
    assert len(got) == 3
    for k, median, mad in got:
        values = [v for name, v in rows if name == k]
        assert median in values and mad in [abs(v - median) for v in values]
