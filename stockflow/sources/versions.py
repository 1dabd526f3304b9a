"""Tables replaced as a whole: readers see the earlier version or the new one, never a part.

Each write goes to a folder of its own below the table's path.  A version counts once it is marked
as accepted, which happens after its check, so a rejected or interrupted write leaves the earlier
version in force.  Older versions stay for readers that have them open.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

ACCEPTED = "_ACCEPTED"


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    return root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), root, jvm.org.apache.hadoop.fs.Path


def mark_version(spark: SparkSession, version: str, mark: str) -> None:
    """Put an empty file named ``mark`` into the folder of a version."""
    fs, folder, new_path = _file_system(spark, version)
    fs.create(new_path(folder, mark)).close()


def replace_table(
    df: DataFrame, path: str, partition_by: str | None = None, check: Callable[[DataFrame], None] | None = None
) -> DataFrame:
    """Write ``df`` as the new version of the table at ``path`` and read it back.

    ``check`` sees the written table and raises to reject it; the rejected version is removed.
    """
    spark = df.sparkSession
    version = f"{path}/version-{time.time_ns():020d}"
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(version)
    written = spark.read.parquet(version)
    if check is not None:
        try:
            check(written)
        except Exception:
            fs, folder, _ = _file_system(spark, version)
            fs.delete(folder, True)
            raise
    mark_version(spark, version, ACCEPTED)
    return written


def current_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest accepted version of the table at ``path``; fails when there is none."""
    fs, root, new_path = _file_system(spark, path)
    versions = [s.getPath() for s in fs.listStatus(root)] if fs.exists(root) else []
    accepted = [v.toString() for v in versions if fs.exists(new_path(v, ACCEPTED))]
    if not accepted:
        raise FileNotFoundError(f"no table at {path}")
    return spark.read.parquet(max(accepted))
