"""Write, audit, publish: a candidate version is published only when no blocking check fails.

Layout under a root folder:

    versions/<version>/<model>   every model of one build, written apart
    published/                   append-only table of published versions
    quality_history/             append-only check results of every run

Readers resolve the newest published version and read its folders, so a
blocked or interrupted build is never visible: its files live in a version
nobody points at, and the pointer row is appended by one committed job.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.config import SuiteSettings
from stockflow.plans.suite import declared_suite, run_suite, suite_summary
from stockflow.plans.warehouse import MODELS, Warehouse
from stockflow.sources.history import append_new_runs, read_history
from stockflow.sources.versions import current_table

POINTER_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("version", T.StringType(), False),
        T.StructField("published_at", T.TimestampType(), False),
    ]
)


class Publication:
    """The published versions under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def pointer_path(self) -> str:
        return f"{self.root}/published"

    @property
    def history_path(self) -> str:
        return f"{self.root}/quality_history"

    def version_path(self, version: str) -> str:
        return f"{self.root}/versions/{version}"

    def current_version(self) -> str | None:
        pointers = read_history(self.spark, self.pointer_path)
        if pointers is None:
            return None
        return pointers.select(F.max_by("version", "seq")).first()[0]

    def publish(self, version: str) -> None:
        pointers = read_history(self.spark, self.pointer_path)
        last = pointers.select(F.max("seq")).first()[0] if pointers is not None else None
        row = [((last or 0) + 1, version, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
        self.spark.createDataFrame(row, POINTER_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.pointer_path
        )

    def read(self, model: str) -> DataFrame:
        version = self.current_version()
        if version is None:
            raise FileNotFoundError("nothing has been published yet")
        return current_table(self.spark, f"{self.version_path(version)}/{model}")


@dataclass(frozen=True)
class Verdict:
    version: str
    total: int
    passed: int
    failed: int
    warnings: int
    blocking: int
    published: bool

    @property
    def exit_code(self) -> int:
        return 0 if self.published else 1


VERDICT_SCHEMA = T.StructType(
    [
        T.StructField("total", T.LongType(), False),
        T.StructField("passed", T.LongType(), False),
        T.StructField("failed", T.LongType(), False),
        T.StructField("warnings", T.LongType(), False),
        T.StructField("blocking", T.LongType(), False),
        T.StructField("published", T.BooleanType(), False),
        T.StructField("exit_code", T.IntegerType(), False),
    ]
)


def gated_publish(
    spark: SparkSession,
    landed_dir: str,
    root: str,
    settings: SuiteSettings = SuiteSettings(),
    built_at: dt.datetime | None = None,
    suite=None,
) -> tuple[Verdict, Warehouse]:
    """Build a candidate version, run the suite on it, append the results, publish if nothing blocks.

    All source contracts are checked before anything is staged.

    ``suite`` defaults to the declared suite for ``settings``.
    """
    publication = Publication(spark, root)
    version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    candidate = Warehouse(spark, landed_dir, work_dir=publication.version_path(version), built_at=built_at)
    candidate.stage()
    tables = candidate.build_all()
    checks = declared_suite(settings) if suite is None else suite
    results = run_suite(spark, tables, checks, full_volume=settings.full_volume)
    append_new_runs(results, publication.history_path)
    s = suite_summary(results).first()
    published = s["blocking"] == 0
    if published:
        publication.publish(version)
    verdict = Verdict(version, s["total"], s["passed"], s["failed"], s["warnings"], s["blocking"], published)
    return verdict, candidate


def verdict_frame(spark: SparkSession, v: Verdict) -> DataFrame:
    row = [(v.total, v.passed, v.failed, v.warnings, v.blocking, v.published, v.exit_code)]
    return spark.createDataFrame(row, VERDICT_SCHEMA)


ROW_COUNT_SCHEMA = T.StructType(
    [T.StructField("model", T.StringType(), False), T.StructField("row_count", T.LongType(), False)]
)


def model_row_counts(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """One row per model with its row count (counts run on the written Parquet files)."""
    counts = None
    for name, _ in MODELS:
        one = warehouse.model(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("model"), "row_count"
        )
        counts = one if counts is None else counts.unionByName(one)
    return spark.createDataFrame(counts.collect(), ROW_COUNT_SCHEMA)


def transform(spark: SparkSession, landed_dir: str, staged_dir: str, work_dir: str) -> DataFrame:
    """Build every model from the staged tables under ``staged_dir``, with no gate; report row counts.

    Models go to ``work_dir``, where each replaces its earlier version as a whole.  A missing staged
    table fails the job before any model is built.  Only the manifest is read from ``landed_dir``.
    """
    warehouse = Warehouse(spark, landed_dir, work_dir=work_dir, staged_dir=staged_dir)
    warehouse.staged_tables()
    warehouse.build_all()
    return model_row_counts(spark, warehouse)


def full_build(
    spark: SparkSession, landed_dir: str, root: str, settings: SuiteSettings = SuiteSettings()
) -> tuple[Verdict, DataFrame]:
    """Stage, model, audit and publish; report each model's row count in the candidate version."""
    verdict, candidate = gated_publish(spark, landed_dir, root, settings)
    return verdict, model_row_counts(spark, candidate)


def run_full_build(
    spark: SparkSession, landed_dir: str, root: str, settings: SuiteSettings = SuiteSettings()
) -> int:
    """The exit code of a scheduled full build: 0 published, 1 blocked by a check, 2 stopped by an error."""
    try:
        verdict, counts = full_build(spark, landed_dir, root, settings)
    except Exception:
        logging.getLogger(__name__).exception("the build stopped")
        return 2
    for row in counts.collect():
        logging.getLogger(__name__).info("%s: %d rows", row["model"], row["row_count"])
    return verdict.exit_code
