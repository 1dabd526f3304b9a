"""How the history of a feed was restated, and what became of each landed file's rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.operators.cleaning import ACTIVITY_KEY, ACTIVITY_REQUIRED, any_null

SERIES_KEY = ("source_location_code", "source_indicator_label")


def revision_report(typed: DataFrame) -> DataFrame:
    """Per series of ``typed`` activity: how many observations later arrivals revised, which way and how far.

    An observation's arrivals are compared in the order of ``row_id``; an equal value is a repeat, not a
    revision.  Arrivals are few for each observation, so the window that orders them stays small however
    often a busy location republishes its history.
    """
    arrivals = typed.where(~any_null(list(ACTIVITY_REQUIRED))).select(*ACTIVITY_KEY, "row_id", "metric_value")
    before = F.lag("metric_value").over(Window.partitionBy(*ACTIVITY_KEY).orderBy("row_id"))
    observations = (
        arrivals.withColumn("revised", F.coalesce(before != F.col("metric_value"), F.lit(False)))
        .groupBy(*ACTIVITY_KEY)
        .agg(
            F.count(F.lit(1)).alias("arrivals"),
            F.count_if("revised").alias("revisions"),
            F.min_by("metric_value", "row_id").alias("first"),
            F.max_by("metric_value", "row_id").alias("last"),
        )
    )
    first, last, revised = F.col("first"), F.col("last"), F.col("revisions") > 0
    change = F.when(first != 0, F.lit(100.0) * F.abs(last - first) / F.abs(first))
    return observations.groupBy(*SERIES_KEY).agg(
        F.count(F.lit(1)).alias("observations"),
        F.sum("arrivals").alias("arrivals"),
        F.sum("revisions").alias("revisions"),
        F.count_if(revised).alias("observations_revised"),
        F.count_if(revised & (last > first)).alias("raised"),
        F.count_if(revised & (last < first)).alias("lowered"),
        F.count_if(revised & (last == first)).alias("restored"),
        F.count_if(revised & (first >= 0) & (last < 0)).alias("withdrawn"),
        F.max(change).alias("max_change_pct"),
        F.max(F.when(revised, F.col("event_date"))).alias("last_revised_date"),
    )


def file_lineage(typed: DataFrame, staged: DataFrame, runs: DataFrame) -> DataFrame:
    """Per landed file: the fetch that brought it, and how many of its rows were dropped, superseded or kept.

    ``typed`` is the typed activity, ``staged`` the staged rows with their ``landing_file`` and ``runs``
    the ingestion records.  Each table is reduced to one row for each file before they are joined.
    """
    landed = typed.groupBy("landing_file").agg(
        F.count(F.lit(1)).alias("rows_landed"), F.count_if(any_null(list(ACTIVITY_REQUIRED))).alias("rows_incomplete")
    )
    kept = staged.groupBy("landing_file").agg(
        F.count(F.lit(1)).alias("_staged"),
        F.count_if(F.col("metric_value") < 0).alias("_withdrawing"),
        F.min("event_date").alias("first_event_date"),
        F.max("event_date").alias("last_event_date"),
    )
    fetch = F.min_by(F.struct("run_id", "fetched_at_utc", "sha256"), "line_no").alias("fetch")
    fetches = runs.groupBy(F.col("landing_path").alias("landing_file")).agg(fetch)
    rows_staged = F.coalesce("_staged", F.lit(0))
    return (
        landed.join(kept, "landing_file", "left")
        .join(fetches, "landing_file", "left")
        .select(
            "landing_file",
            "fetch.run_id",
            "fetch.fetched_at_utc",
            "fetch.sha256",
            "rows_landed",
            "rows_incomplete",
            (F.col("rows_landed") - F.col("rows_incomplete") - rows_staged).alias("rows_superseded"),
            rows_staged.alias("rows_staged"),
            F.coalesce("_withdrawing", F.lit(0)).alias("rows_withdrawing"),
            "first_event_date",
            "last_event_date",
        )
    )
