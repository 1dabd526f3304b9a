"""Physical-plan properties of the core jobs."""

import re

import pytest

from stockflow.operators import dimensions, facts, marts
from stockflow.operators.cleaning import dedupe_activity
from stockflow.plans import staging
from stockflow.plans.warehouse import warehouse_for
from stockflow.sources.tables import read_landed

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def unaggregated_single_partition_exchanges(plan: str) -> list[str]:
    """Single-partition exchanges whose input is not a partial aggregate.

    A global aggregate sends one pre-aggregated row per task to one partition,
    which is cheap; raw rows sent to one partition are a funnel.
    """
    lines = plan.splitlines()
    return [
        line
        for line, below in zip(lines, lines[1:] + [""])
        if "Exchange SinglePartition" in line and "partial_" not in below
    ]


@pytest.fixture(scope="module")
def w(spark, folders):
    return warehouse_for(spark, folders["small"])


def core_jobs(spark, w, folder):
    raw = read_landed(spark, folder, "activity_raw")
    return {
        "staging": staging.flag_activity(dedupe_activity(staging.typed_activity(raw))),
        "fact": facts.activity_fact(w.unit_pivot, w.dim_date, w.dim_location, w.dim_indicator, w.population_fact, w.built_at),
        "monthly": marts.monthly_rollup(w.activity_fact, w.dim_date, w.dim_location, w.dim_indicator),
        "peaks": marts.peak_pressure(w.activity_fact, w.dim_location, w.dim_indicator),
        "coverage": marts.coverage_grades(w.activity_fact, w.dim_location, w.dim_indicator),
    }


def test_no_python_and_no_single_partition_exchange(spark, w, folders):
    for name, df in core_jobs(spark, w, folders["small"]).items():
        plan = plan_of(df)
        assert not any(node in plan for node in PYTHON_NODES), name
        assert not unaggregated_single_partition_exchanges(plan), name


def test_bounded_dimensions_are_broadcast(spark, w):
    fact = facts.activity_fact(w.unit_pivot, w.dim_date, w.dim_location, w.dim_indicator, w.population_fact, w.built_at)
    plan = plan_of(fact)
    assert plan.count("BroadcastExchange") >= 2


def test_filters_and_columns_reach_the_scan(spark, w):
    plan = plan_of(w.valid_activity.select("source_location_code", "metric_value"))
    assert re.search(r"PushedFilters: \[[^\]]*IsNotNull\(metric_value\)", plan)
    assert "ReadSchema: struct<source_location_code:string,metric_value:double,is_negative_value:boolean>" in plan


def test_staging_shuffles_twice(spark, folders):
    """Deduplication, outlier flags and the ordered output share one shuffle by location, which takes no sample first."""
    raw = read_landed(spark, folders["small"], "activity_raw")
    plan = plan_of(staging.flag_activity(dedupe_activity(staging.typed_activity(raw))))
    exchanges = [line for line in plan.splitlines() if "Exchange " in line]
    hashed = [line for line in exchanges if "hashpartitioning(source_location_code" in line]
    ranged = [line for line in exchanges if "rangepartitioning(source_location_code" in line]
    assert (len(hashed), len(ranged), len(exchanges)) == (1, 0, 1)


def test_activity_is_not_sorted_to_merge_repeats(spark, w, folders):
    """Aggregates with text in their buffers sort their input, which for the whole feed means spilling it."""
    raw = read_landed(spark, folders["small"], "activity_raw")
    plan = plan_of(staging.flag_activity(dedupe_activity(staging.typed_activity(raw))))
    assert "SortAggregate" not in plan
    assert len(re.findall(r"\bSort \[", plan)) == 2
    nearest_scan = [line for line in plan_of(dimensions.dim_indicator(w.valid_activity)).splitlines() if "Aggregate" in line][-1]
    assert "HashAggregate" in nearest_scan


def test_repeats_are_found_series_by_series(spark, folders):
    """A window that starts anew for each key does so for almost every row of the feed."""
    raw = read_landed(spark, folders["small"], "activity_raw")
    plan = plan_of(dedupe_activity(staging.typed_activity(raw)))
    windows = [line for line in plan.splitlines() if re.search(r"\bWindow \[", line)]
    by_series = re.compile(r"\], \[source_location_code#\d+, source_indicator_label#\d+\]")
    assert windows and all(by_series.search(line) for line in windows)


def test_typing_is_not_repeated_in_a_filter(spark, folders):
    """The text of each landed row is parsed once, not again in a pushed-down filter."""
    raw = read_landed(spark, folders["small"], "activity_raw")
    plan = plan_of(dedupe_activity(staging.typed_activity(raw)))
    parsing = [line.strip().split(" ")[1] for line in plan.splitlines() if "RLIKE" in line]
    assert parsing == ["Project"]
