"""The ingestion manifest: one JSON record per fetch of a source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Field name and Spark type of each manifest record field.
MANIFEST_FIELDS = (
    ("run_id", "string"),
    ("source_name", "string"),
    ("url", "string"),
    ("fetched_at_utc", "timestamp"),
    ("landing_path", "string"),
    ("bytes_downloaded", "bigint"),
    ("sha256", "string"),
    ("http_status", "bigint"),
    ("attempts", "bigint"),
    ("duration_seconds", "double"),
    ("from_cache", "boolean"),
)
LINES_PER_BLOCK = 100_000
RUN_COLUMNS = ("line_no", *[name for name, _ in MANIFEST_FIELDS], "content_changed")


def _field(v: Column, name: str, type_name: str) -> Column:
    if type_name == "timestamp":
        text = F.try_variant_get(v, f"$.{name}", "string")
        return text.try_cast("timestamp")
    return F.try_variant_get(v, f"$.{name}", type_name)


def parse_manifest(lines: DataFrame) -> DataFrame:
    """Typed records of the lines that parse as one complete JSON object.

    Blank, truncated and other unparseable lines are skipped; unknown fields
    are ignored; a line stored twice gives two records.
    """
    # The parser stops after the first value of a text. As an element of an array that goes on after
    # it, a line only parses when nothing follows its value.
    listed = F.try_parse_json(F.concat(F.lit("["), "line", F.lit(",0]")))
    parsed = lines.select(F.col("line_no").cast("bigint").alias("line_no"), listed.alias("_list"))
    single = F.try_variant_get("_list", "$[2]", "variant").isNull() & F.try_variant_get("_list", "$[1]", "variant").isNotNull()
    parsed = parsed.where(single).withColumn("_v", F.try_variant_get("_list", "$[0]", "variant"))
    objects = parsed.where(F.schema_of_variant("_v").startswith("OBJECT"))
    return objects.select("line_no", *[_field(F.col("_v"), n, t).alias(n) for n, t in MANIFEST_FIELDS])


def last_checksums(records: DataFrame) -> DataFrame:
    """(source_name, line_no, sha256) of each source's last record."""
    last = records.groupBy("source_name").agg(F.max_by(F.struct("line_no", "sha256"), "line_no").alias("_last"))
    return last.select("source_name", "_last.line_no", "_last.sha256")


def mark_content_changes(records: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """``content_changed``: the checksum differs from the same source's previous record.

    ``earlier`` holds the last checksum of each source before ``records`` (see :func:`last_checksums`).

    A first record counts as changed, and a NULL checksum on either side
    counts as different.  A few sources share the whole log, so it is cut into
    blocks of lines: records are compared within their block, and a block's
    first record with the last one of the source's block before.
    """
    blocks = records.withColumn("_block", F.floor(F.col("line_no") / LINES_PER_BLOCK))
    last = blocks.groupBy("source_name", "_block").agg(F.max_by(F.struct("sha256"), "line_no").alias("_last"))
    if earlier is not None:
        first_block = earlier.select("source_name", F.lit(-1).cast("bigint").alias("_block"), F.struct("sha256").alias("_last"))
        last = last.unionByName(first_block)
    before = last.select(
        F.col("source_name").alias("_source"),
        F.col("_block").alias("_at"),
        F.lag("_last").over(Window.partitionBy("source_name").orderBy("_block")).alias("_before"),
    )
    within = Window.partitionBy("source_name", "_block").orderBy("line_no")
    known = F.coalesce(F.lag(F.struct("sha256")).over(within), F.col("_before"))
    records = blocks.join(before, F.col("source_name").eqNullSafe(F.col("_source")) & (F.col("_block") == F.col("_at")))
    records = records.withColumn("_known", known)
    first, previous = F.col("_known").isNull(), F.col("_known.sha256")
    same = F.col("sha256").isNotNull() & previous.isNotNull() & (F.col("sha256") == previous)
    return records.withColumn("content_changed", first | ~same).select(*RUN_COLUMNS)


def ingestion_runs(lines: DataFrame) -> DataFrame:
    """Manifest lines as typed provenance records with the content-change flag."""
    return mark_content_changes(parse_manifest(lines))


def source_summary(runs: DataFrame) -> DataFrame:
    """Per source: fetches, changed and cached fetches, first and last fetch, bytes, most attempts."""
    return runs.groupBy("source_name").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if("content_changed").alias("changed_fetches"),
        F.count_if("from_cache").alias("cached_fetches"),
        F.min("fetched_at_utc").alias("first_fetched"),
        F.max("fetched_at_utc").alias("last_fetched"),
        F.sum("bytes_downloaded").alias("bytes_downloaded"),
        F.max("attempts").alias("max_attempts"),
    )
