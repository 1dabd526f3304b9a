"""Membership flags, Unknown members and surrogate-key resolution."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.config import UNKNOWN_KEY


def flag_absent(df: DataFrame, column: str, reference: DataFrame, ref_column: str, flag: str) -> DataFrame:
    """``flag`` is true when ``column`` matches no ``ref_column`` value; rows are kept."""
    ref = reference.select(F.col(ref_column).alias("_ref")).distinct()
    joined = df.join(ref, df[column] == ref["_ref"], "left")
    return joined.withColumn(flag, F.col("_ref").isNull()).drop("_ref")


def flag_present(df: DataFrame, column: str, reference: DataFrame, ref_column: str, flag: str) -> DataFrame:
    """``flag`` is true when ``column`` occurs as ``ref_column`` in ``reference``."""
    ref = reference.select(F.col(ref_column).alias("_ref")).distinct()
    joined = df.join(ref, df[column] == ref["_ref"], "left")
    return joined.withColumn(flag, F.col("_ref").isNotNull()).drop("_ref")


def add_unknown_member(dim: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Append one row holding ``values`` and NULL in every other column."""
    spark = dim.sparkSession
    fields = dim.schema.fields
    row = spark.range(1).select(
        *[F.lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in fields]
    )
    return dim.unionByName(row)


def with_key(df: DataFrame, key: str) -> DataFrame:
    """Replace a NULL surrogate key (no dimension match) by the Unknown key."""
    return df.withColumn(key, F.coalesce(F.col(key), F.lit(UNKNOWN_KEY)).cast("int"))
