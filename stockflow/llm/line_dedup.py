"""Removal of lines that many documents repeat (menus, notices, licence texts)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.session import materialize

# Digests of 16 bytes that are sent to every task; when more lines are repeated, both sides are shuffled.
BROADCAST_LINES = 1_000_000
ASCII_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only; other letters stay as they are.

    ``lower`` is much faster than ``translate`` and gives the same on pure ASCII text.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def text_lines(text: Column) -> Column:
    """The lines of a text; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_digest(line: Column, min_chars: int) -> Column:
    """128-bit digest of the normalised line, null for lines too short to be judged."""
    key = ascii_lower(F.btrim(line, F.lit(ASCII_SPACE)))
    return F.when(F.char_length(key) >= min_chars, F.unhex(F.md5(key)))


def repeated_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """(digest): the lines that at least ``min_docs`` documents share.

    Rows with the same ``doc_id`` count as one document, and so do all rows without one.
    Counting runs on (line, document) pairs, so a line of every third document is summed from
    many tasks and never gathered in one.
    """
    digests = F.transform(text_lines(F.col("text")), lambda line: line_digest(line, min_chars))
    pairs = (
        docs.select("doc_id", F.explode(F.array_distinct(digests)).alias("digest"))
        .where(F.col("digest").isNotNull())
        .groupBy("digest", "doc_id")
        .agg(F.lit(1).alias("one"))
    )
    return pairs.groupBy("digest").agg(F.sum("one").alias("n_docs")).where(F.col("n_docs") >= min_docs).select("digest")


def dedup_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, into: str = "line_dedup") -> DataFrame:
    """``docs`` without repeated lines, and a struct ``into`` (n_lines, n_dropped); a column of that name is replaced.

    A line is compared without surrounding ASCII white space and with A-Z in lower case.
    Lines of at least ``min_chars`` code points found in ``min_docs`` documents or more go from
    every document; the others stay in their order, unchanged.  A document that loses all its
    lines keeps an empty text, and so does one whose text is null.  An empty table gives an empty table.

    Every line becomes a row and the kept ones are put together again by their position, so the work
    grows with the number of lines, also in a very long text.
    """
    repeated = materialize(repeated_lines(docs, min_docs, min_chars), "repeated-lines")
    if repeated.count() <= BROADCAST_LINES:
        repeated = F.broadcast(repeated)
    others = [c for c in docs.columns if c not in ("text", into)]
    # The other columns travel in a struct, beside the first line only, so no name can clash.
    lines = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.struct(F.lit(1).alias("of"), *[F.col(f"`{c}`") for c in others]).alias("document"),
        text_lines(F.col("text")).alias("lines"),
    )
    lines = lines.select("row", "document", F.posexplode("lines").alias("at", "line")).select(
        "row", F.when(F.col("at") == 0, F.col("document")).alias("document"), "at", "line", line_digest(F.col("line"), min_chars).alias("key")
    )
    dropped = F.col("digest").isNotNull()
    kept = F.array_sort(F.collect_list(F.when(~dropped, F.struct("at", "line"))))
    rows = (
        lines.join(repeated, F.col("key") == F.col("digest"), "left")
        .groupBy("row")
        .agg(
            F.first("document", ignorenulls=True).alias("document"),
            F.array_join(F.transform(kept, lambda piece: piece["line"]), "\n").alias("text"),
            F.struct(F.count("*").alias("n_lines"), F.count_if(dropped).alias("n_dropped")).alias("counts"),
        )
    )
    columns = [F.col("text") if c == "text" else F.col("document")[c].alias(c) for c in docs.columns if c != into]
    return rows.select(*columns, F.col("counts").alias(into))
