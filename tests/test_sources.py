"""Manifest parsing, content changes, fingerprints, histories and profiles."""

import hashlib
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from stockflow.sources.files import EmptyFileError, file_fingerprints
from stockflow.sources.manifest import ingestion_runs
from stockflow.sources.profile import catalog_profile


def _record(line_no, source, sha, run="r1"):
    # Made-up fetch records for the test.
    body = {"run_id": run, "source_name": source, "url": "https://feeds.example.invalid/x", "sha256": sha,
            "fetched_at_utc": "2021-02-20T20:30:50.000000+00:00", "bytes_downloaded": 10, "attempts": 1,
            "duration_seconds": 1.5, "from_cache": False, "http_status": None, "landing_path": "landing/x.csv",
            "unexpected": "ignored"}
    return (line_no, json.dumps(body))


def test_manifest_skips_corrupt_lines_and_flags_changes(spark):
    lines = [
        _record(1, "a", "s1"),
        (2, '{"run_id": "r1", "source_'),  # truncated
        (3, ""),
        (4, "[1, 2]"),
        (4, _record(4, "a", "s9")[1] + " trailing"),
        (4, _record(4, "a", "s9")[1] * 2),  # two records run together
        (4, ", ".join([_record(4, "a", "s9")[1]] * 2)),
        _record(5, "a", "s1"),  # same payload: unchanged
        _record(6, "b", "t1"),
        _record(7, "a", "s2"),
        _record(7, "a", "s2"),  # logged twice
        _record(9, "b", None),  # a NULL checksum counts as different
        _record(10, "b", None),
    ]
    df = spark.createDataFrame(lines, "line_no long, line string")
    got = [(r["line_no"], r["source_name"], r["content_changed"]) for r in ingestion_runs(df).orderBy("line_no", "source_name").collect()]
    assert got == [(1, "a", True), (5, "a", False), (6, "b", True), (7, "a", True), (7, "a", False), (9, "b", True), (10, "b", True)]
    one = ingestion_runs(df).where("line_no = 1").first()
    assert one["http_status"] is None and one["duration_seconds"] == 1.5 and one["fetched_at_utc"].year == 2021


def test_fingerprints_match_hashlib_and_reject_empty_files(spark):
    root = tempfile.mkdtemp(prefix="fingerprint-")
    payloads = {"_hidden.bin": b"abc", ".dot": b"\x00\x01", "plain.txt": b"hello\n"}
    for name, data in payloads.items():
        with open(f"{root}/{name}", "wb") as fh:
            fh.write(data)
    got = {r["file_name"]: (r["bytes"], r["sha256"]) for r in file_fingerprints(spark, {"t": root}).collect()}
    assert got == {n: (len(d), hashlib.sha256(d).hexdigest()) for n, d in payloads.items()}
    open(f"{root}/empty.csv", "wb").close()
    with pytest.raises(EmptyFileError, match="empty.csv"):
        file_fingerprints(spark, {"t": root})


def test_profile(spark):
    df = spark.createDataFrame([(1, "x", [1.0])], "a int, b string, c array<double>")
    got = [tuple(r) for r in catalog_profile(spark, {"t": df}).orderBy("ordinal").collect()]
    assert got == [("t", 1, "a", "int", 1), ("t", 2, "b", "string", 1), ("t", 3, "c", "array<double>", 1)]


def test_landed_contracts_hold(spark, folders):
    raw = spark.read.parquet(f"{folders['medium']}/activity_raw.parquet")
    assert raw.select(F.count_distinct("row_id")).first()[0] == raw.count()
