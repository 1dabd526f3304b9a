"""Token counts through a stored digest cache, so that no text is ever encoded twice."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.tokens import file_digest, tokenizer_for

CACHE_SCHEMA = "content_digest binary, n_tokens long, tokenizer_digest string"


def read_cache(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """(content_digest, n_tokens) stored for one tokenizer version; empty when the folder is new.

    A job stopped while it appended may have left counts that its retry stored again, so each
    digest is taken once.
    """
    try:
        stored = spark.read.schema(CACHE_SCHEMA).parquet(cache)
    except AnalysisException:
        stored = spark.createDataFrame([], CACHE_SCHEMA)
    return (
        stored.where(F.col("tokenizer_digest") == version)
        .groupBy("content_digest")
        .agg(F.max("n_tokens").alias("n_tokens"))
    )


def _encode(path: str, ids_of_batch: int = 4):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer_for(path).encode
        for batch in batches:
            counts = [len(encode(text.as_py())) // ids_of_batch for text in batch["text"]]
            yield pa.record_batch({"content_digest": batch["content_digest"], "n_tokens": pa.array(counts, pa.int64())})

    return run


def count_tokens(docs: DataFrame, cache: str, tokenizer_path: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens), one row per row of ``docs``; null texts count as empty.

    Counts are looked up in the Parquet folder ``cache`` by the digests of the normalised content
    and of the tokenizer file.  Only texts not found there are encoded, each distinct text once,
    and their counts are appended.  No begin, end or other special tokens are added.
    """
    spark = docs.sparkSession
    version = file_digest(tokenizer_path)
    content = F.coalesce(F.col("text"), F.lit(""))
    keyed = docs.select("doc_id", content.alias("text")).withColumn("content_digest", F.unhex(F.sha2("text", 256)))
    # One row stands for each unknown text. Texts are shuffled by row, not by digest: copies of one
    # text spread over all tasks, and only the chosen row's text is encoded.
    chosen = (
        keyed.groupBy("content_digest")
        .agg(F.min("doc_id").alias("chosen_id"))
        .join(read_cache(spark, cache, version), "content_digest", "left_anti")
        .withColumnRenamed("content_digest", "chosen_digest")
    )
    same = (F.col("content_digest") == F.col("chosen_digest")) & F.col("doc_id").eqNullSafe(F.col("chosen_id"))
    (
        keyed.join(chosen, same, "left_semi")
        .select("content_digest", "text")
        .mapInArrow(_encode(tokenizer_path), "content_digest binary, n_tokens long")
        .dropDuplicates(["content_digest"])
        .withColumn("tokenizer_digest", F.lit(version))
        .write.mode("append")
        .parquet(cache)
    )
    return keyed.select("doc_id", "content_digest", F.octet_length("text").cast("long").alias("n_bytes")).join(
        read_cache(spark, cache, version), "content_digest"
    ).select("doc_id", "n_bytes", "n_tokens")
