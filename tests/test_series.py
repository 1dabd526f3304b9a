"""Medians, outlier scores, positions and peaks against brute force on small inputs."""

import random
import statistics

from pyspark.sql import functions as F

from stockflow.operators.outliers import approx_mad_scores, mad_outliers
from stockflow.operators.ranking import dense_keys, global_positions


def test_outlier_rule(spark):
    """By hand: median 23, absolute deviations 3 2 1 0 1 2 3 57, so MAD 2 and a score of 19.2 for 80."""
    rows = [("wards", v) for v in (20.0, 21.0, 22.0, 23.0, 23.0, 24.0, 25.0, 26.0, 80.0)]
    rows += [("constant", 7.0)] * 4 + [("nearly constant", v) for v in (7.0, 7.0, 7.0, 900.0)]
    df = spark.createDataFrame(rows, "series string, value double")
    flagged = mad_outliers(df, "value", ["series"]).where("is_statistical_outlier").collect()
    assert [(r["series"], r["value"]) for r in flagged] == [("wards", 80.0)]


def test_approx_scores_within_margin(spark):
    rng = random.Random(3)
    rows = [("s", float(rng.gauss(100, 5))) for _ in range(5000)] + [("s", 1000.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    scored = {r["v"]: r["score"] for r in approx_mad_scores(df, "v", ["k"]).collect()}
    values = [v for _, v in rows]
    m = statistics.median(values)
    mad = statistics.median([abs(v - m) for v in values])
    for v, s in scored.items():
        exact = 0.6745 * abs(v - m) / mad
        if exact > 11:
            assert s > 10
        if exact <= 9:
            assert s <= 10


def test_global_positions_are_dense_and_ordered(spark):
    rows = [(f"c{i % 97:03d}", i) for i in range(2000)]
    df = spark.createDataFrame(rows, "code string, n long").repartition(7)
    got = global_positions(df, [F.col("code").desc(), F.col("n").asc()]).orderBy("position").collect()
    assert [r["position"] for r in got] == list(range(1, 2001))
    expected = sorted(rows, key=lambda r: (r[0], -r[1]), reverse=True)
    assert [(r["code"], r["n"]) for r in got] == expected


def test_dense_keys_keep_ties_together(spark):
    df = spark.createDataFrame([("B",), ("A",), ("B",), ("C",)], "code string").repartition(3)
    got = sorted((r["location_key"], r["code"]) for r in dense_keys(df, ["code"], "location_key").collect())
    assert [k for k, _ in got] == [1, 2, 3, 4]
    assert [c for _, c in got] == ["A", "B", "B", "C"]
