"""File fingerprints: size and SHA-256 of every file below a set of paths."""

from __future__ import annotations

from collections.abc import Mapping
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class EmptyFileError(ValueError):
    """A landed file has no bytes."""


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """(path, length) of every file below ``path``, hidden names included.

    Spark's file sources skip names starting with '_' or '.', so the listing
    uses the Hadoop file system of the path directly (metadata only).
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        status = it.next()
        found.append((status.getPath().toString(), int(status.getLen())))
    return found


def changed_files(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Number, total length and latest modification time of the files below ``path``: differs when they change."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = (0, 0, 0)
    files = fs.listFiles(root, True) if fs.exists(root) else None
    while files is not None and files.hasNext():
        status = files.next()
        found = found[0] + 1, found[1] + status.getLen(), max(found[2], status.getModificationTime())
    return found


def _arrow_uri(path: str) -> str:
    """The Hadoop path as Arrow spells it: ``s3`` instead of ``s3a``, special characters escaped."""
    scheme, _, rest = path.partition(":")
    scheme = "s3" if scheme in ("s3a", "s3n") else scheme
    return f"{scheme}:{'' if rest.startswith('//') else '//'}{quote(rest)}"


def _digests(batches):
    """SHA-256 of each file, read in 1 MiB chunks (no whole-file buffer)."""
    import hashlib

    from pyarrow import fs as pafs

    for pdf in batches:
        sums = []
        for path in pdf["path"]:
            filesystem, inner = pafs.FileSystem.from_uri(_arrow_uri(path))
            digest = hashlib.sha256()
            with filesystem.open_input_stream(inner) as stream:
                while chunk := stream.read(1 << 20):
                    digest.update(chunk)
            sums.append(digest.hexdigest())
        yield pdf.assign(sha256=sums)


def file_fingerprints(spark: SparkSession, tables: Mapping[str, str]) -> DataFrame:
    """One row per file: table name, file name, bytes and lower-case hex SHA-256.

    Files are listed through Hadoop (hidden names included) and hashed by the
    executors, one file per row, streaming its bytes; a file of zero bytes
    fails the job, naming it.
    """
    listed = [(table, p, n) for table, root in tables.items() for p, n in list_files(spark, root)]
    empty = [p for _, p, n in listed if n == 0]
    if empty:
        raise EmptyFileError(f"empty landed files: {empty}")
    if not listed:
        raise EmptyFileError("no landed files found")
    files = spark.createDataFrame(listed, "table_name string, path string, bytes bigint")
    files = files.repartition(min(len(listed), spark.sparkContext.defaultParallelism), "path")
    hashed = files.mapInPandas(_digests, "table_name string, path string, bytes bigint, sha256 string")
    return hashed.select(
        "table_name",
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        "bytes",
        "sha256",
    )
