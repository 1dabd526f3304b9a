"""Positions and dense keys without funnelling a table through one task.

``Window.orderBy`` without a partition moves every row to a single task.
Here a range-partitioned sort spreads the rows over many tasks; each row
takes its position inside its partition from ``monotonically_increasing_id``
(partition index in the upper bits, row index below), and a table with one
row per partition supplies the offsets.  That table is bounded by the
partition count, so broadcasting it is safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.session import materialize

_PARTITION_SHIFT = 33


def _sorted_sequence(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # Written once so that every later reader sees the same sequence numbers.
    return materialize(ordered.withColumn("_seq", F.monotonically_increasing_id()), name)


def global_positions(
    df: DataFrame, order: Sequence[Column], name: str = "position", number_type: str = "int"
) -> DataFrame:
    """Number rows 1..N in ``order``; ties get consecutive numbers in an open order."""
    tagged = _sorted_sequence(df, order, f"positions-{name}")
    part = F.shiftright("_seq", _PARTITION_SHIFT)
    blocks = tagged.groupBy(part.alias("_part")).agg(
        F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    before = F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = blocks.select("_part", "_first", F.coalesce(before, F.lit(0)).alias("_before"))
    numbered = tagged.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    pos = (F.col("_seq") - F.col("_first") + F.col("_before") + 1).cast(number_type)
    return numbered.withColumn(name, pos).drop("_part", "_seq", "_first", "_before")


def dense_keys(df: DataFrame, natural_key: Sequence[str], key: str) -> DataFrame:
    """Surrogate keys 1..N in ascending natural-key order."""
    return global_positions(df, [F.col(c).asc() for c in natural_key], key)


def bounded_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Positions for a frame whose size is bounded by construction (a top-n, one run)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
