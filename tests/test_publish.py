"""Write, audit, publish: a blocked build leaves the published version untouched."""

import tempfile

import pytest
from pyspark.sql import functions as F

from stockflow.operators import checks as Q
from stockflow.plans.publish import Publication, gated_publish, run_full_build, transform
from stockflow.plans.suite import Check
from stockflow.plans.warehouse import Warehouse
from stockflow.sources.versions import current_table, replace_table


def test_publish_then_block(spark, folders):
    root = tempfile.mkdtemp(prefix="publish-")
    verdict, first = gated_publish(spark, folders["small"], root, suite=[])
    assert verdict.published and verdict.exit_code == 0
    publication = Publication(spark, root)
    assert publication.current_version() == verdict.version
    before = publication.read("mart_peak_pressure").count()

    blocking = Check("always_fails", "dim_date", "row_count", "Blocks on purpose.",
                     lambda t: Q.check_row_count(t["dim_date"], 10**9))
    warning = Check("warns", "dim_date", "row_count", "Warns only.",
                    lambda t: Q.check_row_count(t["dim_date"], 10**9), severity="warn")
    blocked, _ = gated_publish(spark, folders["small"], root, suite=[blocking, warning])
    assert not blocked.published and blocked.exit_code == 1
    assert (blocked.total, blocked.failed, blocked.warnings, blocked.blocking) == (2, 2, 1, 1)
    assert publication.current_version() == verdict.version
    assert publication.read("mart_peak_pressure").count() == before

    warned, _ = gated_publish(spark, folders["small"], root, suite=[warning])
    assert warned.published and publication.current_version() == warned.version
    history = spark.read.parquet(publication.history_path)
    assert history.select(F.count_distinct("run_id")).first()[0] == 2


def test_transform_starts_from_staged_tables(spark, folders):
    root = tempfile.mkdtemp(prefix="transform-")
    with pytest.raises(FileNotFoundError):
        transform(spark, folders["small"], f"{root}/staged", f"{root}/models")
    Warehouse(spark, folders["small"], work_dir=f"{root}/staged").stage()
    first = transform(spark, folders["small"], f"{root}/staged", f"{root}/models")
    again = transform(spark, folders["small"], f"{root}/staged", f"{root}/models")
    assert sorted(first.collect()) == sorted(again.collect())
    counts = dict(first.collect())
    assert counts["dim_indicator"] == 5 and counts["fct_hospital_activity"] > 0


def test_exit_code_of_a_stopped_build(spark):
    root = tempfile.mkdtemp(prefix="stopped-")
    assert run_full_build(spark, f"{root}/nothing-landed", f"{root}/published") == 2


def test_rejected_table_leaves_the_earlier_one(spark):
    path = tempfile.mkdtemp(prefix="versions-") + "/table"
    replace_table(spark.range(3), path)

    def reject(df):
        raise ValueError("rejected")

    with pytest.raises(ValueError, match="rejected"):
        replace_table(spark.range(9), path, check=reject)
    assert current_table(spark, path).count() == 3
    replace_table(spark.range(5), path)
    assert current_table(spark, path).count() == 5
