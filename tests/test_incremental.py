"""Merging new arrivals into the stored fact, and following the manifest across restarts."""

import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from stockflow.operators import streaks
from stockflow.sources.manifest import ingestion_runs
from stockflow.sources.tables import read_landed
from stockflow.streaming.manifest import read_manifest_history, stream_manifest_changes


def fresh_folder():
    return f"{tempfile.mkdtemp(prefix='incremental-')}/{uuid.uuid4().hex}"


def same_rows(a, b):
    a, b = a.drop("warehouse_built_at"), b.drop("warehouse_built_at")
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_manifest_stream_goes_on_after_a_restart(spark, folders, folder):
    lines = read_landed(spark, folders[folder], "manifest_lines")
    top = lines.agg(F.max("line_no")).first()[0]
    landing, history, checkpoint = fresh_folder(), fresh_folder(), fresh_folder()
    for low, high in ((0, top // 3), (top // 3, top)):
        part = lines.where((F.col("line_no") > low) & (F.col("line_no") <= high))
        part.coalesce(1).write.mode("append").parquet(landing)
        stream_manifest_changes(spark, landing, history, checkpoint).awaitTermination()
    assert same_rows(read_manifest_history(spark, history), ingestion_runs(lines))


def test_streaks_go_on_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(streaks, "ROWS_PER_BLOCK", 3)
    states = "pass pass fail error fail fail pass fail fail".split()
    rows = [(k, "a", s, f"2024-01-0{k + 1}T00:00:00+00:00") for k, s in enumerate(states)] + [(20, "b", "pass", "2024-01-01T00:00:00+00:00")]
    log = spark.createDataFrame(rows, "log_seq bigint, test_name string, status string, executed_at string")
    got = {r.test_name: r for r in streaks.check_trend(log).collect()}
    a, b = got["a"], got["b"]
    assert (a.results, a.bad_results, a.current_status, a.current_streak, a.bad_streaks, a.longest_bad_streak) == (9, 6, "fail", 2, 2, 4)
    assert a.bad_since.isoformat() == "2024-01-08T00:00:00"
    assert (b.results, b.current_streak, b.bad_since, b.bad_streaks, b.longest_bad_streak) == (1, 1, None, 0, 0)
