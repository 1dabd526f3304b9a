"""Hashing, tokens, counts, id files, packing and byte pairs against plain Python and the tokenizer libraries."""

import re
import tempfile
import zlib
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stockflow.llm import grammar
from stockflow.llm.byte_pairs import SPLIT_PATTERN, PairEncoder, decoded_bytes, encode_texts, read_ranks
from stockflow.llm.grammar import Shard, compress, pack_shard, read_token_ids, write_token_ids
from stockflow.llm.packing import pack_documents
from stockflow.llm.text import shingle_set
from stockflow.llm.token_counts import count_tokens
from stockflow.llm.tokens import WordTokenizer, tokenizer_file

# Made up for the test: odd white space, marks, emoji, a special token written as text.
ODD_TEXTS = [
    "", " ", "\n\n", "one", "One, two. three!!  four\n five\t", "a b　c", "été ÉTÉ ßen", "don't I'll",
    "before <|endoftext|> after", "\U0001f600 12 345 x​y", "\r\n\x0b end ", "word " * 3000,
]
PIECES = ["a", "B", "é", "́", " ", "\n", " ", "'s", "!", ".,", "7", "<|endoftext|>", "İ", "日", "\x1c"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(k, text, 7) for k, text in enumerate(ODD_TEXTS)] + [(99, None, 7), (None, "no id", 7), (3, "one", 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens int").repartition(3)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_words_give_the_library_s_ids(name):
    ours, library = WordTokenizer(tokenizer_file(name), max_words=50), Tokenizer.from_file(tokenizer_file(name))

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.sampled_from(PIECES), max_size=12).map("".join))
    def same(text):
        assert np.frombuffer(ours.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids

    same()
    for text in ODD_TEXTS:
        assert np.frombuffer(ours.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_shingles_count_like_plain_sets():
    for text in ODD_TEXTS:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        plain = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
        assert len(shingle_set(text)) == len(plain)
    assert np.array_equal(shingle_set("A b  c\td e f"), shingle_set("a B c d\ne F"))
    assert len(shingle_set(None)) == 0


def test_counts_come_from_the_cache_the_second_time(spark, odd_docs):
    cache, path = tempfile.mkdtemp(prefix="counts-") + "/cache", tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = sorted(count_tokens(odd_docs, cache, path).collect(), key=str)
    texts = [(r["doc_id"], r["text"] or "") for r in odd_docs.collect()]
    wanted = [(d, len(t.encode()), len(library.encode(t, add_special_tokens=False).ids)) for d, t in texts]
    assert [tuple(r) for r in got] == sorted(wanted, key=lambda r: str(got[0].__class__(doc_id=r[0], n_bytes=r[1], n_tokens=r[2])))
    stored = spark.read.parquet(cache)
    assert stored.count() == len({t for _, t in texts})
    files = set(Path(cache).glob("*.parquet"))
    assert sorted(count_tokens(odd_docs, cache, path).collect(), key=str) == got
    assert sum(spark.read.parquet(str(f)).count() for f in set(Path(cache).glob("*.parquet")) - files) == 0


def test_grammar_round_trip_and_random_access():
    rng = np.random.default_rng(5)
    phrase = rng.integers(0, 50_000, 40)
    docs = [np.concatenate([phrase, rng.integers(0, 9, k)]) for k in range(120)] + [np.array([7] * 301), np.array([], int)]
    bounds = np.concatenate(([0], np.cumsum([len(d) for d in docs])))
    payload = pack_shard(np.concatenate(docs).astype("<u4"), bounds)
    shard = Shard(payload)
    assert len(payload) < 4 * bounds[-1]
    assert np.array_equal(shard.all_ids(), np.concatenate(docs))
    for k in (0, 57, 119, 120, 121):
        for start, length in ((0, None), (3, 11), (39, 2), (10**6, 5)):
            stop = None if length is None else start + length
            assert np.array_equal(shard.ids(k, start, length), docs[k][start:stop])


def test_grammar_replaces_pairs_until_none_is_frequent():
    # Made up for the test: copies of one passage behind different beginnings, and a long run of one id.
    rng = np.random.default_rng(5)
    passage = rng.integers(0, 40_000, 3000)
    docs = [np.concatenate((rng.integers(0, 40_000, k % 7), passage)) for k in range(60)] + [np.full(5000, 7)]
    bounds = np.concatenate(([0], np.cumsum([len(d) for d in docs])))
    symbols, ends, rules, _ = compress(np.concatenate(docs).astype("<u4"), bounds)
    pairs = [p for a, b in zip(ends, ends[1:]) for p in zip(symbols[a : b - 1].tolist(), symbols[a + 1 : b].tolist()) if p[0] != p[1]]
    assert max(np.unique(pairs, axis=0, return_counts=True)[1], default=0) < 8
    assert len(symbols) < 60 * 12 + 20
    shard = Shard(pack_shard(np.concatenate(docs).astype("<u4"), bounds))
    assert all(np.array_equal(shard.ids(k), d) for k, d in enumerate(docs))
    assert np.array_equal(shard.all_ids(), np.concatenate(docs))


def test_shards_store_how_long_each_rule_expands(monkeypatch):
    """Readers take the lengths from the shard and never derive them from the rules."""
    ids = np.tile(np.arange(64, dtype="<u4"), 40)
    payload = pack_shard(ids, np.array([0, 100, len(ids)]))
    monkeypatch.setattr(grammar, "expansions", None)
    shard = Shard(payload)
    pairs = [grammar.widths(rule, shard.lengths, shard.first).sum() for rule in shard.rules]
    assert shard.lengths.tolist() == pairs
    assert shard.lengths.max() >= 64
    assert shard.ids(1, 500, 130).tolist() == ids[600:730].tolist()


def test_token_id_files_keep_every_document(spark, odd_docs):
    path, vocabulary = tempfile.mkdtemp(prefix="ids-") + "/files", tokenizer_file("word_bpe_49k.json")
    write_token_ids(odd_docs, path, vocabulary, end_id=2, shard_tokens=500)
    library, at = Tokenizer.from_file(vocabulary), 0
    got = sorted(read_token_ids(spark, path).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in got] == sorted((r["doc_id"] for r in odd_docs.collect()), key=lambda d: -1 if d is None else d)
    texts = {(r["doc_id"], r["text"]) for r in odd_docs.collect()}
    encoded = {(d, np.array([*library.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes()) for d, t in texts}
    for row in got:
        assert row["start"] == at and row["n_tokens"] == len(row["ids"]) // 4
        assert (row["doc_id"], bytes(row["ids"])) in encoded
        at += row["n_tokens"]


def test_packing_keeps_each_id_once_without_padding(spark, odd_docs):
    vocabulary, window = tokenizer_file("word_bpe_49k.json"), 256
    rows = [r.asDict() for r in pack_documents(odd_docs.coalesce(1), vocabulary, 2, window=window, shard_docs=6).collect()]
    sequences, documents = {}, {}
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"] > 0
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        documents.setdefault((r["doc_id"], r["doc_tokens"]), []).append((r["start"], bytes(r["ids"])))
    for pieces in sequences.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]]
        assert ends[-1] <= window and ends[-1] & (ends[-1] - 1) == 0
    library = Tokenizer.from_file(vocabulary)
    for row in odd_docs.where("doc_id <> 3 or text <> 'one'").collect():
        ids = np.array([*library.encode(row["text"] or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert b"".join(x for _, x in sorted(documents[row["doc_id"], len(ids) // 4])) == ids


def test_packing_brings_related_documents_of_the_whole_table_together(spark):
    # Made up for the test: 16 subjects whose documents lie as far apart as they can.
    rows = [(k, " ".join(f"subject{k % 16}word{(k // 16 + j) % 12}" for j in range(8))) for k in range(256)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartitionByRange(4, "doc_id")
    pieces = pack_documents(docs, tokenizer_file("word_bpe_49k.json"), 2, window=256, shard_docs=32).collect()
    sequences = {}
    for r in pieces:
        sequences.setdefault(r["sequence_id"], []).append(r["doc_id"] % 16)
    neighbours = [a == b for subjects in sequences.values() for a, b in zip(subjects, subjects[1:])]
    assert sum(neighbours) > 0.7 * len(neighbours) > 0


def test_byte_pairs_match_the_library_and_decode_exactly(odd_docs):
    ranks = read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN.removeprefix("(?U)"), mergeable_ranks=ranks, special_tokens={})
    got = encode_texts(odd_docs, ranks).withColumn("decoded", decoded_bytes("ids", ranks)).collect()
    wanted = [(r["doc_id"], library.encode_ordinary(r["text"] or ""), (r["text"] or "").encode()) for r in odd_docs.collect()]
    assert sorted((str(r["doc_id"]), list(r["ids"]), bytes(r["decoded"])) for r in got) == sorted((str(d), i, t) for d, i, t in wanted)


def test_long_words_are_merged_in_parts_with_the_library_s_ids(spark):
    # Made up for the test: random letters, runs of one letter, and short phrases repeated without blanks.
    rng = np.random.default_rng(11)
    words = ["".join(rng.choice(list("etaonshrdlé日"), n)) for n in (255, 256, 257, 384, 385, 640, 5000)]
    words += ["a" * 1001, "abc" * 300, "=-" * 500, " " * 700, "x" + "the" * 333 + " end"]
    ranks = read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN.removeprefix("(?U)"), mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame(list(enumerate(words)), "doc_id long, text string")
    assert {r["doc_id"]: list(r["ids"]) for r in encode_texts(docs, ranks).collect()} == {
        k: library.encode_ordinary(w) for k, w in enumerate(words)
    }


def test_words_without_a_common_piece_in_two_parts_are_merged_whole(spark):
    # Made up for the test: pieces grow as long as the parts, so those of two parts never end in the same place.
    ranks = {bytes([b]): b for b in range(256)} | {b"ab" * n: 255 + n for n in range(1, 200)}
    word = "b" + "ab" * 190
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN.removeprefix("(?U)"), mergeable_ranks=ranks, special_tokens={})
    got = encode_texts(spark.createDataFrame([(1, word)], "doc_id long, text string"), ranks).first()
    assert list(got["ids"]) == library.encode_ordinary(word)


def test_byte_pairs_remember_a_bounded_number_of_words():
    ranks = read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN.removeprefix("(?U)"), mergeable_ranks=ranks, special_tokens={})
    ours = PairEncoder(ranks, max_words=40)

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.sampled_from([*PIECES, "the", " ing", "'ll", "  ", "\x85"]), max_size=12).map("".join))
    def same(text):
        assert np.frombuffer(ours.encode(text), "<u4").tolist() == library.encode_ordinary(text)
        assert len(ours.known) <= 40

    same()


def test_empty_tables(spark, odd_docs):
    none, root = odd_docs.limit(0), tempfile.mkdtemp(prefix="empty-")
    assert count_tokens(none, f"{root}/cache", tokenizer_file("byte_bpe_50k.json")).count() == 0
    write_token_ids(none, f"{root}/ids", tokenizer_file("word_bpe_49k.json"), 2)
    assert read_token_ids(spark, f"{root}/ids").count() == 0
    assert pack_documents(none, tokenizer_file("word_bpe_49k.json"), 2).count() == 0
    assert encode_texts(none, read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))).count() == 0
    assert zlib.crc32(b"") == 0
