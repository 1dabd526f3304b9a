"""Following the ingestion manifest as a stream, flagging content changes.

A record's flag depends on the checksum before it alone, so a table with the last checksum of every source is
all that is carried from one batch to the next.  Within a batch the records are compared by the same
distributed step as in a batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stockflow.sources.manifest import RUN_COLUMNS, last_checksums, mark_content_changes, parse_manifest
from stockflow.sources.partitions import list_folders

LINE_SCHEMA = "line_no bigint, line string"


def _before_batch(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """The last checksums as they stood before a batch, also when the batch is done again."""
    done = [int(name.partition("=")[2]) for name in list_folders(spark, path) if name.startswith("batch_id=")]
    earlier = [number for number in done if number < batch_id]
    return spark.read.parquet(f"{path}/batch_id={max(earlier)}") if earlier else None


def stream_manifest_changes(
    spark: SparkSession, landing_folder: str, history_path: str, checkpoint: str, files_per_batch: int = 1
) -> StreamingQuery:
    """Append flagged manifest records below ``history_path`` as manifest files arrive, in line order.

    The checkpoint keeps which files were read.  Each micro-batch writes folders of its own, which a
    retry writes again, so no record is missing or stored twice after a restart.
    """
    lines = spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing_folder)
    checksums = f"{history_path}/checksums"

    def append(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        earlier = _before_batch(session, checksums, batch_id)
        target = f"{history_path}/records/batch_id={batch_id}"
        mark_content_changes(parse_manifest(batch), earlier).write.mode("overwrite").parquet(target)
        last = session.read.parquet(target).select("source_name", "line_no", "sha256")
        last = last_checksums(last if earlier is None else last.unionByName(earlier))
        last.coalesce(1).write.mode("overwrite").parquet(f"{checksums}/batch_id={batch_id}")

    return (
        lines.writeStream.foreachBatch(append)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_manifest_history(spark: SparkSession, history_path: str) -> DataFrame:
    return spark.read.parquet(f"{history_path}/records").select(*RUN_COLUMNS)
