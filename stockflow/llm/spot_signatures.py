"""Document fingerprints from spot signatures, in DataFrame functions only.

A signature is a common word (the anchor) with up to three content words that follow it before the
next common word.  Anchors lie in running prose and hardly in menus or lists, so fingerprints follow what
a document says.  The fingerprint is the set of its signatures; likeness is the Jaccard
similarity of two such sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Articles, conjunctions, prepositions, pronouns and auxiliaries of English, French, German and Spanish.
COMMON_WORDS = """
a an and are as at be but by can for from had has have he her his i if in is it its no not of on or our she so that
the their them then there these they this to was we were what when which who will with would you your
au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur lui mais ne nous on ou par pas plus
pour que qui sa se ses son sont sur un une vous
als am auch auf aus bei bis das dass dem den der des die durch ein eine einem einen einer er es für hat ich ihr im ist
mit nach nicht noch nur oder sich sie sind so über um und unter vom von vor war wie wir wird zu zum zur
al como con del el ella ellos era es esta este ha hay las lo los más me mi muy nos o para pero por sin sobre su sus
también te tiene todo y ya
""".split()

CHAIN_WORDS = 3
# Lists and menus hold few common words: after so many words without one, the next word is an anchor.
LONGEST_RUN = 12
MAX_RANGES = 200


def spot_signatures(text: Column, common_words: list[str] = COMMON_WORDS, chain_words: int = CHAIN_WORDS) -> Column:
    """The distinct signatures of a text as sorted 32-bit hashes; never empty, null counts as empty.

    The start of the text is an anchor too.  A text without content words has one signature, of
    the text itself.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(F.lower(text), r"[\s\p{Punct}]+"), lambda w: w != "")
    marked = F.transform(words, lambda w: F.when(w.isin(common_words), F.concat(F.lit("\n"), w)).otherwise(w))
    joined = F.concat(F.lit("^ "), F.array_join(marked, " "))
    runs = F.split(F.regexp_replace(joined, rf"((?:[^ \n]+ ){{{LONGEST_RUN}}})(?=[^ \n])", "$1\n"), "\n")
    chains = F.transform(runs, lambda run: F.substring_index(F.rtrim(run), " ", chain_words + 1))
    chains = F.filter(chains, lambda chain: F.contains(chain, F.lit(" ")))
    chains = F.when(F.size(chains) > 0, chains).otherwise(F.array(F.concat(F.lit("="), text)))
    return F.array_sort(F.array_distinct(F.transform(chains, lambda c: F.xxhash64(c).bitwiseAND(F.lit(0xFFFFFFFF)))))


def fingerprint_text(signatures: Column) -> Column:
    """A fingerprint as text: eight hexadecimal digits for each signature, in ascending order."""
    return F.array_join(F.transform(signatures, lambda s: F.lower(F.lpad(F.hex(s), 8, "0"))), "")


def likeness(a: Column, b: Column, at_least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets, 0 to 1.

    Sets whose sizes alone rule out ``at_least`` are not compared and get 0.
    """
    both = F.size(F.array_intersect(a, b))
    exact = both / (F.size(a) + F.size(b) - both)
    return F.when(F.least(F.size(a), F.size(b)) < at_least * F.greatest(F.size(a), F.size(b)), F.lit(0.0)).otherwise(exact)


def with_next_document(docs: DataFrame) -> DataFrame:
    """Every document beside the next by ascending doc_id, the last beside the first.

    Columns: doc_id, text, spots (its signatures), next_text, next_spots.

    Rows without doc_id come first; rows that share one are ordered by text.  Documents are shuffled
    once, into up to ``MAX_RANGES`` ranges of ids that hold about as many documents each; only
    the first document of each range is read a second time, for the end of the range before it.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    shares = [k / MAX_RANGES for k in range(1, MAX_RANGES)]
    cuts = sorted(set(docs.agg(F.percentile_approx("doc_id", shares, 10_000)).first()[0] or []))
    passed = F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < F.col("doc_id")) if cuts else F.array()
    docs = docs.withColumn("range", F.when(F.col("doc_id").isNull(), -1).otherwise(F.size(passed)))
    # At most one id for each range, so it is safe to broadcast, and the texts stay where they are.
    first_ids = docs.groupBy("range").agg(F.min("doc_id").alias("first_id"))
    firsts = (
        docs.join(F.broadcast(first_ids), "range")
        .where(F.col("doc_id").eqNullSafe(F.col("first_id")))
        .groupBy("range")
        .agg(F.min("text").alias("first_text"))
    )
    # One row for each range: the text that follows it.
    ranges = Window.orderBy("range")
    following = firsts.select(
        "range",
        F.coalesce(F.lead("first_text").over(ranges), F.first("first_text").over(ranges)).alias("following"),
    ).withColumn("following_spots", spot_signatures(F.col("following")))
    within = Window.partitionBy("range").orderBy("doc_id", "text")
    return (
        docs.withColumn("spots", spot_signatures(F.col("text")))
        .withColumns({"next_text": F.lead("text").over(within), "next_spots": F.lead("spots").over(within)})
        .join(following, "range")
        .select(
            "doc_id",
            "text",
            "spots",
            F.coalesce("next_text", "following").alias("next_text"),
            F.coalesce("next_spots", "following_spots").alias("next_spots"),
        )
    )
