"""Typing, NULL-key removal and order-aware deduplication of landed feeds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.parse import parse_date, parse_double, rounded_count, whole_number
from stockflow.functions.text import clean_text

RAW_TEXT = ("entity", "iso_code", "date", "indicator", "value")


def type_activity(raw: DataFrame) -> DataFrame:
    """Typed landed activity rows, one per input row; unparseable values become NULL.

    Text is cleaned in one projection and parsed in the next, so each
    column is trimmed once per row.
    """
    cleaned = raw.select(
        F.col("row_id").cast("bigint").alias("row_id"),
        F.col("landing_file"),
        F.col("line_no").cast("bigint").alias("line_no"),
        *[clean_text(c).alias(c) for c in RAW_TEXT],
    )
    return cleaned.select(
        "row_id",
        "landing_file",
        "line_no",
        F.col("entity").alias("location_name"),
        F.col("iso_code").alias("source_location_code"),
        parse_date(F.col("date")).alias("event_date"),
        F.col("indicator").alias("source_indicator_label"),
        parse_double(F.col("value")).alias("metric_value"),
    )


ACTIVITY_KEY = ("source_location_code", "event_date", "source_indicator_label")
ACTIVITY_REQUIRED = ACTIVITY_KEY + ("metric_value",)


def any_null(columns: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def drop_null_keys(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any required column."""
    return df.dropna(how="any", subset=list(required))


def _keep_by(df: DataFrame, keys: Sequence[str], order: str, last: bool) -> DataFrame:
    rest = [c for c in df.columns if c not in keys]
    pick = F.max_by if last else F.min_by
    picked = df.groupBy(*keys).agg(pick(F.struct(*rest), F.col(order)).alias("_kept"))
    return picked.select(*[F.col(k) for k in keys], *[F.col(f"_kept.{c}").alias(c) for c in rest]).select(
        *df.columns
    )


def dedupe_keep_last(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Keep, per key, the row with the largest ``order`` value (the last arrival).

    One aggregate with ``max_by`` over the other columns as a struct (Spark
    runs it as a sort aggregate, which spills, because the buffer holds
    text).  Partial aggregation merges repeats before the shuffle, and the
    key spreads one busy location over many tasks because it includes the
    date.
    """
    return _keep_by(df, keys, order, last=True)


def dedupe_keep_first(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Keep, per key, the row with the smallest ``order`` value (the first listing)."""
    return _keep_by(df, keys, order, last=False)


def keep_last_complete(
    df: DataFrame, keys: Sequence[str], required: Sequence[str], order: str, arrivals: str | None = None
) -> DataFrame:
    """Drop rows lacking a required column, then keep the last row (largest ``order``) per key.

    ``arrivals`` names a column for the number of complete rows that the kept one stands for.

    Completeness is tested inside the aggregate: ``max_by`` skips rows whose
    ordering is NULL, so an incomplete row never wins and a key with no
    complete row keeps nothing.  A filter before the aggregate would be
    pushed below a typing projection, where Catalyst inlines the parse
    expressions and every row's text would be trimmed and parsed twice.
    """
    complete = ~any_null(list(required))
    rest = [c for c in df.columns if c not in keys]
    counted = [F.count_if(complete).alias(arrivals)] if arrivals else []
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.when(complete, F.col(order))).alias("_kept"), *counted)
    extra = [arrivals] if arrivals else []
    return (
        picked.where(F.col("_kept").isNotNull())
        .select(*[F.col(k) for k in keys], *[F.col(f"_kept.{c}").alias(c) for c in rest], *extra)
        .select(*df.columns, *extra)
    )


def latest_arrivals(rows: DataFrame) -> DataFrame:
    """The last complete arrival per activity key, with ``arrivals``: how many complete ones the key had.

    Most activity rows are no repeats, so merging them before the shuffle would
    only sort the whole feed once more.  The rows go to their location's
    partition as they are and are sorted once, series by series; windows on a
    series use the same partitions and the same order.  A window on each key would
    start anew for almost every row, so repeats are told by the date before, and
    counted by how many complete rows a series has up to the next date.
    """
    complete = ~any_null(ACTIVITY_REQUIRED)
    arrived = rows.withColumn("_arrival", F.when(complete, F.col("row_id"))).repartition("source_location_code")
    series = Window.partitionBy("source_location_code", "source_indicator_label")
    latest = series.orderBy("event_date", F.desc_nulls_last("_arrival"))
    so_far = latest.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_all = latest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    counted = arrived.withColumns(
        {
            "_date_before": F.lag("event_date").over(latest),
            "_so_far": F.count("_arrival").over(so_far),
            "_in_all": F.count("_arrival").over(in_all),
        }
    )
    repeated = F.col("event_date").eqNullSafe(F.col("_date_before"))
    kept = counted.where(F.col("_arrival").isNotNull() & ~repeated)
    at_next = F.coalesce(F.lead("_so_far").over(series.orderBy("event_date")), F.col("_in_all") + 1)
    return kept.withColumn("arrivals", at_next - F.col("_so_far")).drop("_arrival", "_date_before", "_so_far", "_in_all")


def dedupe_activity(typed: DataFrame) -> DataFrame:
    """Drop rows lacking a key or value, then let the last arrival win per key.

    Each row keeps its landed file and counts the complete arrivals of its key.
    """
    rows = typed.select("row_id", "landing_file", "location_name", *ACTIVITY_KEY, "metric_value")
    # Rows without a code would all meet in one partition.  Testing trimmed text is cheap; dates and values are
    # not tested here, because the filter is pushed below the typing and would parse them again.
    return latest_arrivals(drop_null_keys(rows, ["source_location_code", "source_indicator_label"]))


def clean_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim the given text columns and turn empty text into NULL."""
    return df.withColumns({c: clean_text(c) for c in columns})


def fill_blank_labels(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Replace NULL or blank labels with a default per column."""
    return df.withColumns({c: F.coalesce(clean_text(c), F.lit(v)) for c, v in defaults.items()})


def type_population(raw: DataFrame) -> DataFrame:
    """Typed population rows: whole years, populations rounded half to even."""
    return raw.select(
        F.col("line_no").cast("bigint").alias("line_no"),
        clean_text("country_name").alias("location_name"),
        clean_text("country_code").alias("iso_alpha_3"),
        whole_number("year", "int").alias("calendar_year"),
        rounded_count("value").alias("population"),
    )
