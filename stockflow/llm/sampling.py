"""Bounded samples of labelled texts, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def text_digest(text: Column | str) -> Column:
    """Equal texts have equal digests."""
    return F.xxhash64(text)


def class_sample(labelled: DataFrame, label: str, per_class: int) -> DataFrame:
    """(label, digest): at most ``per_class`` distinct digests of each class, drawn evenly from all of them.

    A text counts once in a class however often it is repeated, so no text outweighs the others.
    Digests are spread evenly, so a class of n texts is first thinned to little more than it needs; only what is
    left is ranked.
    """
    distinct = labelled.select(label, "digest").distinct()
    sizes = distinct.groupBy(F.col(label).alias("of_label")).agg(F.count("*").alias("of_size"))
    share = F.shiftrightunsigned("digest", 11) / float(1 << 53)
    thinned = distinct.join(sizes, F.col(label) == F.col("of_label")).where(
        share * F.col("of_size") < 1.2 * per_class + 100
    )
    rank = F.row_number().over(Window.partitionBy(label).orderBy("digest"))
    return thinned.withColumn("rank", rank).where(F.col("rank") <= per_class).select(label, "digest")
