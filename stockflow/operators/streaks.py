"""Unbroken runs of states in an ordered log, without gathering a long log in one task.

The log is cut into blocks.  Within a block every streak becomes one row; where a streak of one block goes on
in the next, the two are joined.  Only streaks, not log rows, are looked at across blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 100_000


def _merge_neighbours(parts: DataFrame, name: str, within: list[str]) -> DataFrame:
    """Join neighbouring parts of one state into streaks."""
    order = Window.partitionBy(name, *within).orderBy("first_seq")
    starts = F.coalesce(F.lag("is_bad").over(order) != F.col("is_bad"), F.lit(True))
    numbered = parts.withColumn("_starts", starts).withColumn("streak", F.count_if("_starts").over(order))
    return numbered.groupBy(name, *within, "streak", "is_bad").agg(
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
        F.sum("length").alias("length"),
        F.min_by("first_at", "first_seq").alias("first_at"),
        F.max_by("last_status", "last_seq").alias("last_status"),
    )


def state_streaks(log: DataFrame, name: str, order: str, is_bad: Column, at: str, status: str) -> DataFrame:
    """One row for each streak of good or bad rows of each ``name``, by ascending ``order``.

    Columns: the name, is_bad, first_seq, last_seq, length, first_at (``at`` of the first row) and
    last_status.
    """
    rows = log.select(
        name,
        F.floor(F.col(order) / ROWS_PER_BLOCK).alias("block"),
        F.coalesce(is_bad, F.lit(True)).alias("is_bad"),
        F.col(order).alias("first_seq"),
        F.col(order).alias("last_seq"),
        F.lit(1).cast("bigint").alias("length"),
        F.col(at).alias("first_at"),
        F.col(status).alias("last_status"),
    )
    return _merge_neighbours(_merge_neighbours(rows, name, ["block"]), name, []).drop("streak")


def check_trend(log: DataFrame) -> DataFrame:
    """Per check of a quality history: results, current state and since when it is bad, bad streaks.

    A row is good when its status is exactly 'pass'.  A run without the check does not end a streak.
    """
    streaks = state_streaks(log, "test_name", "log_seq", F.col("status") != "pass", "executed_at", "status")
    bad = F.col("is_bad")
    current = F.struct("is_bad", "length", "first_at", "last_status")
    trend = streaks.groupBy("test_name").agg(
        F.sum("length").alias("results"),
        F.coalesce(F.sum(F.when(bad, F.col("length"))), F.lit(0)).alias("bad_results"),
        F.max_by(current, "last_seq").alias("current"),
        F.count_if(bad).alias("bad_streaks"),
        F.coalesce(F.max(F.when(bad, F.col("length"))), F.lit(0)).alias("longest_bad_streak"),
    )
    return trend.select(
        "test_name",
        "results",
        "bad_results",
        F.col("current.last_status").alias("current_status"),
        F.col("current.length").alias("current_streak"),
        F.when(F.col("current.is_bad"), F.col("current.first_at").try_cast("timestamp")).alias("bad_since"),
        "bad_streaks",
        "longest_bad_streak",
    )
