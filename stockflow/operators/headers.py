"""Heading normalisation and source contracts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stockflow.config import SourceContract
from stockflow.functions.text import normalize_heading


class ContractError(ValueError):
    """A landed source lacks expected columns or rows."""


def normalize_headers(df: DataFrame, renames: Mapping[str, str] | None = None) -> DataFrame:
    """Rename every column to its snake-case form, then apply explicit renames."""
    names = [normalize_heading(c) for c in df.columns]
    out = df.toDF(*names)
    if renames:
        out = out.withColumnsRenamed(dict(renames))
    return out


HEADING_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("ordinal", T.IntegerType(), False),
        T.StructField("source_name", T.StringType(), False),
        T.StructField("normalized_name", T.StringType(), False),
    ]
)


def heading_listing(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column of each table: its position, stored heading and normalised name."""
    rows = [
        (name, i + 1, col, normalize_heading(col))
        for name, df in tables.items()
        for i, col in enumerate(df.columns)
    ]
    return spark.createDataFrame(rows, HEADING_SCHEMA)


CONTRACT_SCHEMA = T.StructType(
    [
        T.StructField("source_name", T.StringType(), False),
        T.StructField("table_name", T.StringType(), False),
        T.StructField("missing_columns", T.ArrayType(T.StringType(), False), False),
        T.StructField("row_count", T.LongType(), False),
        T.StructField("min_rows", T.LongType(), False),
        T.StructField("passed", T.BooleanType(), False),
    ]
)


def contract_verdict(df: DataFrame, contract: SourceContract) -> tuple:
    """(source, table, missing columns, rows, floor, passed) for one landed source."""
    present = set(df.columns)
    missing = [c for c in contract.columns if c not in present]
    rows = df.count()
    passed = not missing and (contract.min_rows <= 0 or rows >= contract.min_rows)
    return (contract.source_name, contract.table_name, missing, rows, contract.min_rows, passed)


def schema_contract(
    spark: SparkSession, sources: Iterable[tuple[DataFrame, SourceContract]]
) -> DataFrame:
    """Verdict table: one row per source with its missing columns and row count."""
    rows = [contract_verdict(df, c) for df, c in sources]
    return spark.createDataFrame(rows, CONTRACT_SCHEMA)


def require_contract(df: DataFrame, contract: SourceContract) -> DataFrame:
    """Raising form: fail on missing columns first, then on too few rows."""
    present = set(df.columns)
    missing = [c for c in contract.columns if c not in present]
    if missing:
        raise ContractError(f"{contract.source_name}: missing columns {missing}")
    if contract.min_rows > 0:
        seen = df.limit(contract.min_rows).count()
        if seen < contract.min_rows:
            raise ContractError(
                f"{contract.source_name}: {seen} rows, at least {contract.min_rows} required"
            )
    return df
