"""Headings, strict parsing, deduplication and label decomposition on small hand-made rows."""

import pytest
from pyspark.sql import functions as F

from stockflow.config import ACTIVITY
from stockflow.functions.parse import rounded_count, strict_date, strict_double, strict_flag, whole_number
from stockflow.functions.text import clean_text, normalize_heading
from stockflow.operators.cleaning import (
    dedupe_activity,
    dedupe_keep_first,
    dedupe_keep_last,
    drop_null_keys,
    keep_last_complete,
    type_activity,
)
from stockflow.operators.headers import ContractError, contract_verdict, require_contract
from stockflow.operators.labels import UnknownLabelError, decompose_labels, require_known_labels


@pytest.mark.parametrize(
    "heading, expected",
    [
        ("Country Name", "country_name"),
        ("alpha-3", "alpha_3"),
        ("iso_3166-2", "iso_3166_2"),
        ("  Région  ", "region"),
        ("__Sub--Region__", "sub_region"),
        ("Value (per 100k)", "value_per_100k"),
    ],
)
def test_normalize_heading(heading, expected):
    assert normalize_heading(heading) == expected


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strict_date(spark):
    values = ["2021-02-28", " 2021-03-01 ", "2021-02-30", "2022-13-01", "n/a", "", None, "2021-1-05", "2021"]
    got = _one_col(spark, values, strict_date)
    assert [str(d) if d else None for d in got] == ["2021-02-28", "2021-03-01"] + [None] * 7


def test_strict_double(spark):
    values = ["12", "-3.5e2", " 7 ", "NaN", "..", "12,5", "1.2.3", "", None, "1e999", "inf", "0x10", "1d"]
    got = _one_col(spark, values, strict_double)
    assert got == [12.0, -350.0, 7.0] + [None] * 10


def test_whole_numbers_and_counts(spark):
    assert _one_col(spark, ["2019.0", "2019", " 2020 ", "n/a", "2019.5"], lambda c: whole_number(c, "int")) == [
        2019, 2019, 2020, None, None,
    ]
    assert _one_col(spark, ["2.5", "3.5", "1.2e3", "..", "-0.5"], rounded_count) == [2, 4, 1200, None, 0]


def test_flags_and_text(spark):
    assert _one_col(spark, ["true", " True ", "TRUE", "yes", "0", "", None, "false"], strict_flag) == [
        True, True, True, False, False, False, False, False,
    ]
    assert _one_col(spark, ["  NA ", "", "   ", None, "a b"], clean_text) == ["NA", None, None, None, "a b"]


RAW = "row_id bigint, landing_file string, line_no bigint, entity string, iso_code string, date string, indicator string, value string"


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW)


def test_dedupe_keeps_last_valid_arrival(spark):
    label = "Daily ICU occupancy"
    rows = [
        (1, "f1", 2, "Aland", "AAA", "2021-01-01", label, "10"),
        (2, "f1", 3, "Aland", " AAA ", "2021-01-01", label, "11"),  # padded repeat, a later correction
        (3, "f2", 2, "Aland", "AAA", "2021-01-01", label, "NaN"),  # unparseable: never replaces
        (4, "f2", 3, "Aland", "AAA", "2021-01-02", label, "5"),
        (5, "f2", 4, "Aland", "AAA", "2021-01-02", label, "-1"),  # a negative correction wins
        (6, "f2", 5, "Aland", "AAA", "2021-01-02", label.lower(), "7"),  # other case: other key
        (7, "f2", 6, "Aland", None, "2021-01-03", label, "1"),  # NULL code: dropped
    ]
    got = dedupe_activity(type_activity(_raw(spark, rows)))
    kept = {(r["event_date"].isoformat(), r["source_indicator_label"]): (r["row_id"], r["metric_value"]) for r in got.collect()}
    assert kept == {
        ("2021-01-01", label): (2, 11.0),
        ("2021-01-02", label): (5, -1.0),
        ("2021-01-02", label.lower()): (6, 7.0),
    }


def test_kept_rows_count_the_complete_arrivals_of_their_key(spark):
    label = "Daily ICU occupancy"
    days = {"2021-01-01": ["1", "x", "2"], "2021-01-02": ["x"], "2021-01-03": ["3"], "no date": ["4"], "2021-01-04": ["5", "6", ""]}
    arrived = [(code, day, value) for code in ("AAA", "BBB") for day, values in days.items() for value in values]
    rows = [(k, "f1", k, "Aland", code, day, label, value) for k, (code, day, value) in enumerate(arrived)]
    got = dedupe_activity(type_activity(_raw(spark, rows))).collect()
    kept = {(r["source_location_code"], r["event_date"].isoformat()): (r["metric_value"], r["arrivals"]) for r in got}
    wanted = {"2021-01-01": (2.0, 2), "2021-01-03": (3.0, 1), "2021-01-04": (6.0, 2)}
    assert len(got) == 6 and kept == {(code, day): found for code in ("AAA", "BBB") for day, found in wanted.items()}


def test_dedupe_does_not_depend_on_partitioning(spark, folders):
    raw = spark.read.parquet(f"{folders['odd']}/activity_raw.parquet")
    one = dedupe_activity(type_activity(raw.repartition(1)))
    many = dedupe_activity(type_activity(raw.repartition(13, "entity")))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_keep_last_complete(spark):
    rows = [
        (1, "X", 10.0),
        (2, "X", None),  # later but incomplete: the earlier row stays
        (3, "Y", None),  # no complete row: the key disappears
        (4, None, 1.0),  # NULL key: dropped
        (5, "Z", 1.0),
        (6, "Z", 2.0),
    ]
    df = spark.createDataFrame(rows, "line_no long, k string, v double")
    got = {r["k"]: (r["line_no"], r["v"]) for r in keep_last_complete(df, ["k"], ["k", "v"], "line_no").collect()}
    assert got == {"X": (1, 10.0), "Z": (6, 2.0)}


def test_keep_last_complete_equals_filter_then_dedupe(spark, folders):
    typed = type_activity(spark.read.parquet(f"{folders['odd']}/activity_raw.parquet")).select(
        "row_id", "location_name", "source_location_code", "event_date", "source_indicator_label", "metric_value"
    )
    key = ["source_location_code", "event_date", "source_indicator_label"]
    fused = keep_last_complete(typed, key, [*key, "metric_value"], "row_id")
    stepwise = dedupe_keep_last(drop_null_keys(typed, [*key, "metric_value"]), key, "row_id")
    assert fused.count() > 0
    assert fused.exceptAll(stepwise).count() == 0 and stepwise.exceptAll(fused).count() == 0


def test_keep_first_listing(spark):
    df = spark.createDataFrame([(3, "X", "late"), (1, "X", "early"), (2, "Y", "only")], "line_no long, k string, v string")
    got = {r["k"]: r["v"] for r in dedupe_keep_first(df, ["k"], "line_no").collect()}
    assert got == {"X": "early", "Y": "only"}


def test_label_decomposition(spark):
    labels = ["Daily ICU occupancy", "daily icu occupancy PER MILLION", "Weekly new hospital admissions per million"]
    df = spark.createDataFrame([(x,) for x in labels], "source_indicator_label string")
    got = {r["source_indicator_label"]: r for r in decompose_labels(df).collect()}
    a, b, c = (got[x] for x in labels)
    assert a["base_indicator_code"] == b["base_indicator_code"] == "daily_intensive_care_occupancy"
    assert (a["indicator_code"], b["indicator_code"]) == (
        "daily_intensive_care_occupancy",
        "daily_intensive_care_occupancy_per_million",
    )
    assert (a["unit"], b["unit"]) == ("Count", "Per million")
    assert a["measure_semantics"] == "Stock (point-in-time)"
    assert c["measure_semantics"] == "Flow (period total)"
    assert c["indicator_code"] == "weekly_all_hospital_new_admissions_per_million"
    require_known_labels(df)


@pytest.mark.parametrize("bad", ["ICU occupancy", "Daily occupancy", "Daily ICU beds", "Monthly ICU occupancy"])
def test_unknown_label_fails(spark, bad):
    df = spark.createDataFrame([("Daily ICU occupancy",), (bad,)], "source_indicator_label string")
    with pytest.raises(UnknownLabelError, match=bad):
        require_known_labels(df)


def test_contract(spark):
    df = spark.createDataFrame([("a", "b")], "entity string, iso_code string")
    verdict = contract_verdict(df, ACTIVITY)
    assert verdict[2] == ["date", "indicator", "value"] and verdict[5] is False
    with pytest.raises(ContractError, match="missing columns"):
        require_contract(df, ACTIVITY)
    full = spark.createDataFrame([("a",) * 5], "entity string, iso_code string, date string, indicator string, value string")
    with pytest.raises(ContractError, match="at least 500"):
        require_contract(full, ACTIVITY)


def test_every_unknown_label_is_named(spark):
    labels = [f"Daily visitors to ward {k:02d}" for k in range(25)]
    with pytest.raises(UnknownLabelError) as failure:
        require_known_labels(spark.createDataFrame([(x,) for x in labels], "source_indicator_label string"))
    assert all(x in str(failure.value) for x in labels)
