"""The jobs of this package over a folder of Parquet tables; each takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.archive import read_archive, write_archive
from stockflow.llm.byte_pairs import decoded_bytes, encode_texts, read_ranks
from stockflow.llm.grammar import read_token_ids, write_token_ids
from stockflow.llm.language import predicted_language, train_language_model
from stockflow.llm.line_dedup import dedup_lines
from stockflow.llm.packing import pack_documents
from stockflow.llm.quality import score_quality, train_quality_model
from stockflow.llm.shingle_join import similar_documents
from stockflow.llm.spot_signatures import fingerprint_text, likeness, spot_signatures, with_next_document
from stockflow.llm.token_counts import count_tokens
from stockflow.llm.tokens import tokenizer_file
from stockflow.llm.vector_dedup import near_duplicate_vectors
from stockflow.llm.whitening import whiten_vectors
from stockflow.session import scratch_path

WORD_TOKENIZER, BYTE_TOKENIZER = "word_bpe_49k.json", "byte_bpe_50k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
END_ID = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many went because ten documents share them, and the kept text's digest."""
    return dedup_lines(_table(spark, folder, "documents"), min_docs=10, min_chars=1).select(
        "doc_id",
        "line_dedup.n_lines",
        "line_dedup.n_dropped",
        F.sha2("text", 256).alias("kept_sha256"),
    )


def page_archive_index(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archive back and list its records."""
    path = scratch_path(spark, "page-archive")
    write_archive(_table(spark, folder, "pages"), path, min_revisit_bytes=100)
    return read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    cache = scratch_path(spark, "token-counts")
    counts = count_tokens(_table(spark, folder, "documents"), cache, tokenizer_file(BYTE_TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids as compressed files, read them back and list the documents."""
    path = scratch_path(spark, "token-ids")
    write_token_ids(_table(spark, folder, "documents"), path, tokenizer_file(WORD_TOKENIZER), END_ID)
    return read_token_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document into training sequences of 4096 tokens, related documents together."""
    pieces = pack_documents(_table(spark, folder, "documents"), tokenizer_file(WORD_TOKENIZER), END_ID, window=4096)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def _held_out() -> Column:
    """A quarter of all documents, chosen by id, from which nothing is learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language by a model that never saw the held-out quarter of documents."""
    docs = _table(spark, folder, "documents").withColumn("held_out", _held_out())
    model = train_language_model(docs.where(~F.col("held_out")))
    return docs.withColumn("found", predicted_language(F.col("text"), model)).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings of the same label whose cosine is at least 0.98."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"), threshold=0.98)


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share three quarters of their five-word shingles."""
    return similar_documents(_table(spark, folder, "documents"), percent=75, width=5)


def fingerprint_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document, an edited copy whose last quarter comes from the next one, and compare."""
    n_chars = F.char_length("text")
    quarter = F.floor(n_chars / 4).cast("int")
    pairs = with_next_document(_table(spark, folder, "documents")).withColumn(
        "edited", F.concat(F.substring("text", F.lit(1), n_chars - quarter), F.substring("next_text", F.lit(1), quarter))
    )
    found = pairs.select(
        "doc_id",
        n_chars.cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        "spots",
        "next_spots",
        spot_signatures(F.col("edited")).alias("edited_spots"),
    )
    return found.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprint_text(F.col("spots")).alias("fingerprint"),
        fingerprint_text(F.col("edited_spots")).alias("edited_fingerprint"),
        likeness(F.col("spots"), F.col("edited_spots")).alias("near_edited"),
        likeness(F.col("spots"), F.col("next_spots")).alias("near_next"),
    )


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document by byte-pair ranks, decode the ids again and give digests of both."""
    ranks = read_ranks(tokenizer_file(BYTE_RANKS))
    return encode_texts(_table(spark, folder, "documents"), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decoded_bytes(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whiten every embedding along the four directions of greatest variance."""
    return whiten_vectors(_table(spark, folder, "embeddings"), components=4)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality by a model that never saw the held-out quarter; from 0.7 on it counts as good."""
    docs, metadata = _table(spark, folder, "documents"), ["n_chars"]
    model = train_quality_model(docs.where(~_held_out()), _table(spark, folder, "labels"), metadata=metadata)
    return score_quality(docs, model, metadata).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
