"""Table profiles: columns, positions, Spark types and row counts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("ordinal", T.IntegerType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("data_type", T.StringType(), False),
    ]
)


def catalog_profile(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column of each table with its position, simple type name and the table's row count.

    Row counts come from one aggregate per table, run by the executors.
    """
    columns = spark.createDataFrame(
        [
            (name, i + 1, f.name, f.dataType.simpleString())
            for name, df in tables.items()
            for i, f in enumerate(df.schema.fields)
        ],
        PROFILE_SCHEMA,
    )
    counts = None
    for name, df in tables.items():
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return columns.join(counts, "table_name").select(
        "table_name", "ordinal", "column_name", "data_type", "row_count"
    )
