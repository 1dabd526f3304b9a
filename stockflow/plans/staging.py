"""Staging: landed feeds to typed, deduplicated, flagged tables.

Each function checks its source contract first, then works lazily; the
caller decides where the result is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow import config as C
from stockflow.functions.parse import strict_flag
from stockflow.functions.text import clean_text
from stockflow.operators.cleaning import (
    ACTIVITY_KEY,
    ACTIVITY_REQUIRED,
    any_null,
    clean_columns,
    dedupe_activity,
    dedupe_keep_first,
    drop_null_keys,
    fill_blank_labels,
    keep_last_complete,
    type_activity,
    type_population,
)
from stockflow.operators.headers import normalize_headers, require_contract
from stockflow.operators.labels import LABEL_ATTRIBUTES, require_known_labels, with_label_attributes
from stockflow.operators.members import flag_absent
from stockflow.operators.outliers import mad_outliers

STAGED_ACTIVITY_COLUMNS = (
    "source_location_code",
    "location_name",
    "event_date",
    "source_indicator_label",
    *LABEL_ATTRIBUTES,
    "metric_value",
    "is_statistical_outlier",
    "is_negative_value",
)
# What the staged table keeps about the arrival of each row.
ARRIVAL_COLUMNS = ("row_id", "landing_file", "arrivals")
SERIES_KEY = ("source_location_code", "source_indicator_label")


def typed_activity(raw: DataFrame) -> DataFrame:
    """Contract-checked, typed activity rows (one per landed row)."""
    return type_activity(require_contract(raw, C.ACTIVITY))


def flag_activity(deduped: DataFrame, threshold: float = C.OUTLIER_THRESHOLD, keep=()) -> DataFrame:
    """Label attributes, outlier and negative flags on deduplicated activity, each code's rows in key order.

    The partitioning on the location code that deduplication leaves also serves
    the per-series window (a series never spans two partitions) and the ordered
    output, so the feed is shuffled once.  Label attributes are added last: they
    would make the sorted rows three times as wide.
    A code's rows are bounded by its labels and the calendar after
    deduplication.  Unknown labels get NULL attributes; validate with
    :func:`require_known_labels` before publishing the result.
    """
    flagged = mad_outliers(deduped, "metric_value", SERIES_KEY, threshold).sortWithinPartitions(*ACTIVITY_KEY)
    return (
        with_label_attributes(flagged)
        .withColumn("is_negative_value", F.col("metric_value") < 0)
        .select(*keep, *STAGED_ACTIVITY_COLUMNS)
    )


def stage_activity(raw: DataFrame, threshold: float = C.OUTLIER_THRESHOLD) -> DataFrame:
    """The whole activity staging: contract, typing, NULL keys, last arrival, labels, flags.

    Fails when a label lies outside the vocabulary.
    """
    deduped = dedupe_activity(typed_activity(raw))
    require_known_labels(deduped)
    return flag_activity(deduped, threshold)


def sorted_by_key(df: DataFrame, key=ACTIVITY_KEY) -> DataFrame:
    """Range-partition and sort by key so that the written table is in key order."""
    return df.repartitionByRange(*key).sortWithinPartitions(*key)


def valid_activity(staged: DataFrame) -> DataFrame:
    """Staged rows with a value that is not negative, without the negative flag."""
    return staged.where(F.col("metric_value").isNotNull() & ~F.col("is_negative_value")).drop(
        "is_negative_value"
    )


GEOGRAPHY_COLUMNS = ("country_name", "alpha_2", "alpha_3", "region", "sub_region", "intermediate_region")


def stage_geography(raw: DataFrame) -> DataFrame:
    """Country list: six trimmed columns, labelled blank regions, first listing per alpha-3."""
    df = normalize_headers(require_contract(raw, C.COUNTRIES), {"name": "country_name"})
    df = clean_columns(df.select("line_no", *GEOGRAPHY_COLUMNS), GEOGRAPHY_COLUMNS)
    df = fill_blank_labels(df, {"region": C.UNCLASSIFIED_REGION, "sub_region": C.UNCLASSIFIED_REGION})
    kept = dedupe_keep_first(drop_null_keys(df, ["alpha_3"]), ["alpha_3"], "line_no")
    return kept.select("alpha_3", "country_name", "alpha_2", "region", "sub_region", "intermediate_region")


OVERRIDE_TEXT = ("source_code", "location_name", "location_type", "parent_iso_alpha_3", "region", "sub_region")


def stage_overrides(raw: DataFrame) -> DataFrame:
    """Location overrides without comment rows; strict population flag; nothing deduplicated."""
    df = normalize_headers(require_contract(raw, C.OVERRIDES))
    df = df.where(~F.coalesce(clean_text("source_code").startswith("#"), F.lit(False)))
    return clean_columns(df, OVERRIDE_TEXT).select(
        F.col("line_no").cast("bigint").alias("line_no"),
        *OVERRIDE_TEXT,
        strict_flag("has_population_data").alias("has_population_data"),
    )


POPULATION_KEY = ("iso_alpha_3", "calendar_year")


def typed_population(raw: DataFrame) -> DataFrame:
    return type_population(normalize_headers(require_contract(raw, C.POPULATION)))


def stage_population(raw: DataFrame, geography: DataFrame) -> DataFrame:
    """Yearly population: complete rows, later revisions win, roll-up codes flagged."""
    kept = keep_last_complete(typed_population(raw), POPULATION_KEY, [*POPULATION_KEY, "population"], "line_no")
    flagged = flag_absent(kept, "iso_alpha_3", geography, "alpha_3", "is_aggregate")
    return flagged.select("iso_alpha_3", "calendar_year", "location_name", "population", "is_aggregate")


def valid_population(staged: DataFrame) -> DataFrame:
    """Real countries with a positive population."""
    return staged.where(~F.col("is_aggregate") & (F.col("population") > 0)).select(
        "iso_alpha_3", "location_name", "calendar_year", "population"
    )


LOCATION_LIST_COLUMNS = (
    "source_location_code",
    "location_name",
    "iso_alpha_2",
    "iso_alpha_3",
    "location_type",
    "parent_iso_alpha_3",
    "region",
    "sub_region",
    "intermediate_region",
    "has_population_data",
    "classification_source",
)


def conform_locations(geography: DataFrame, overrides: DataFrame) -> DataFrame:
    """Countries and override locations in one shape, with a provenance tag; no deduplication."""
    countries = geography.select(
        F.col("alpha_3").alias("source_location_code"),
        F.col("country_name").alias("location_name"),
        F.col("alpha_2").alias("iso_alpha_2"),
        F.col("alpha_3").alias("iso_alpha_3"),
        F.lit(C.COUNTRY_TYPE).alias("location_type"),
        F.col("alpha_3").alias("parent_iso_alpha_3"),
        "region",
        "sub_region",
        "intermediate_region",
        F.lit(True).alias("has_population_data"),
        F.lit(C.COUNTRY_SOURCE).alias("classification_source"),
    )
    listed = overrides.select(
        F.col("source_code").alias("source_location_code"),
        "location_name",
        F.lit(None).cast("string").alias("iso_alpha_2"),
        F.lit(None).cast("string").alias("iso_alpha_3"),
        "location_type",
        "parent_iso_alpha_3",
        "region",
        "sub_region",
        F.lit(None).cast("string").alias("intermediate_region"),
        "has_population_data",
        F.lit(C.OVERRIDE_SOURCE).alias("classification_source"),
    )
    return countries.unionByName(listed).select(*LOCATION_LIST_COLUMNS)


def staging_audit(
    source: str, landed_rows: DataFrame, staged: DataFrame, complete: Column | None = None, arrivals: str | None = None
) -> DataFrame:
    """One row of counts for a staged source: rows in and out, and why the others went.

    How many landed rows were complete is either told by ``arrivals``, a column of the staged table that
    counts them for each kept row, or found by testing ``complete`` on the landed rows.  The first way
    never parses the feed again: counting its rows reads no column.
    """
    counted = F.count(F.lit(1)) if complete is None else F.count_if(complete)
    rows_in = landed_rows.agg(F.count(F.lit(1)).alias("rows_in"), counted.alias("complete"))
    flag = "is_statistical_outlier"
    rows_out = staged.agg(
        F.count(F.lit(1)).alias("rows_out"),
        (F.count_if(flag) if flag in staged.columns else F.lit(0)).cast("bigint").alias("outliers_flagged"),
        (F.coalesce(F.sum(arrivals), F.lit(0)) if arrivals else F.lit(None)).cast("bigint").alias("arrived"),
    )
    # Two tables of one row each.
    both = rows_in.join(rows_out, F.lit(True)).withColumn("complete", F.coalesce("arrived", "complete"))
    return both.select(
        F.lit(source).alias("source_name"),
        "rows_in",
        "rows_out",
        (F.col("rows_in") - F.col("complete")).alias("nulls_dropped"),
        (F.col("complete") - F.col("rows_out")).alias("duplicates_dropped"),
        "outliers_flagged",
        (F.col("rows_in") - F.col("rows_out")).alias("rows_rejected"),
    )


__all__ = [
    "ACTIVITY_KEY",
    "ACTIVITY_REQUIRED",
    "require_known_labels",
    "conform_locations",
    "flag_activity",
    "sorted_by_key",
    "stage_activity",
    "stage_geography",
    "stage_overrides",
    "stage_population",
    "staging_audit",
    "typed_activity",
    "typed_population",
    "valid_activity",
    "valid_population",
]
