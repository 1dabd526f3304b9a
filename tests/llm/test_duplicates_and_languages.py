"""Similarity joins, line removal, fingerprints, archives and language models on small rows."""

import hashlib
import random
import tempfile
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stockflow.llm.archive import read_archive, write_archive
from stockflow.llm.components import connected_components
from stockflow.llm.language import predicted_language, train_language_model
from stockflow.llm.line_dedup import dedup_lines
from stockflow.llm.shingle_join import _repeated, differences, similar_documents
from stockflow.llm.spot_signatures import likeness, spot_signatures, with_next_document
from stockflow.llm.vector_dedup import near_duplicate_vectors


def groups_of(ids, links):
    """Smallest id in reach of each id."""
    group = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (3, 2)]
    got = dict(tuple(r) for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100)}


def test_similar_documents_match_brute_force(spark):
    """Copies with more and more changed words, short texts, and texts around the threshold."""
    rng, rows = random.Random(2), []
    words = [f"w{k}" for k in range(400)]
    for size in (1, 2, 4, 5, 6, 8, 9, 12, 30, 70, 200):
        for _ in range(3):
            base = rng.choices(words, k=size)
            for changes in (0, 0, 1, 1, 2, 3, 6):
                copy = list(base)
                for _ in range(min(changes, size)):
                    copy[rng.randrange(size)] = rng.choice(words)
                rows.append((len(rows), " ".join(copy)))
                rows.append((len(rows), " ".join([*copy, "more"])))
    sets = {}
    for i, text in rows:
        w = text.split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    wanted = {i: (len(sets[i]), g) for i, g in groups_of(sets, links).items()}
    wanted |= {1000: (0, 1000), 1001: (0, 1001)}
    rows += [(1000, None), (1001, " \n ")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, key string").repartition(5)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_documents(docs).collect()}
    assert got == wanted
    assert similar_documents(docs.limit(0)).count() == 0


def linked_groups(rows, percent):
    """Group of each document by comparing all pairs of five-word shingle sets."""
    sets = {}
    for i, text in rows:
        w = text.split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))}
    links = [
        (a, b)
        for a, b in combinations(sorted(sets), 2)
        if 100 * len(both := sets[a] & sets[b]) >= percent * (len(sets[a]) + len(sets[b]) - len(both))
    ]
    return groups_of(sets, links)


@pytest.mark.parametrize("percent", [50, 60, 75, 90])
def test_many_copies_around_the_threshold_keep_all_links(spark, percent):
    """Edited copies of one text, copies of these copies, and texts that share one passage only."""
    rng, texts = random.Random(percent), []
    words = [f"w{k}" for k in range(2000)]

    def edited(text, changes):
        text = list(text)
        for _ in range(changes):
            at = rng.randrange(len(text))
            text[at : at + rng.randrange(2)] = rng.choices(words, k=rng.randrange(1, 3))
        return text

    base = rng.choices(words, k=90)
    for _ in range(70):
        texts.append(edited(base, rng.randrange(9)))
        texts.append(edited(rng.choice(texts), rng.randrange(4)))
        texts.append(base[:30] + rng.choices(words, k=50))
    texts += [rng.choices(words[:3], k=k) for k in range(1, 9) for _ in range(6)]
    rng.shuffle(texts)
    rows = [(k, " ".join(text)) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert {r["doc_id"]: r["component_id"] for r in similar_documents(docs, percent).collect()} == linked_groups(rows, percent)


def test_documents_without_id_and_with_a_repeated_id(spark):
    text = " ".join(f"w{k}" for k in range(40))
    rows = [(None, text), (4, text), (4, text), (7, text + " more"), (9, "other words"), (9, None), (None, None)]
    docs = spark.createDataFrame([(*r, r[0]) for r in rows], "doc_id long, text string, component_id long")
    got = Counter(tuple(r) for r in similar_documents(docs).collect())
    assert got == Counter([(None, 36, None), (4, 36, 4), (4, 36, 4), (7, 37, 4), (9, 1, 9), (9, 0, 9), (None, 0, None)])


def test_independent_edits_of_one_text_never_meet():
    """What copies show of their differences is all their own, so no two copies become candidates."""
    head = np.arange(1000, dtype=np.uint64)
    shown = []
    for k in range(30):
        at = 7 * k
        own = np.concatenate((np.delete(head, slice(at, at + 20)), np.arange(20, dtype=np.uint64) + np.uint64(5000 + 20 * k)))
        similar, count, found = differences(head, np.sort(own), 75)
        assert similar and len(found) == 40
        shown += found[:count].tolist()
    assert len(shown) == len(set(shown)) == 600


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = []
    for label in (0, 1):
        for _ in range(30):
            base = rng.standard_normal(16)
            rows += [(len(rows) + k, (base + rng.standard_normal(16) * s).tolist(), label) for k, s in enumerate((0, 0, 0.02, 0.06, 0.1))]
    unit = {i: np.array(v, np.float32).astype(float) for i, v, _ in rows}
    unit = {i: v / np.linalg.norm(v) for i, v in unit.items()}
    labels = {i: label for i, _, label in rows}
    links = [(a, b) for a in unit for b in unit if a < b and labels[a] == labels[b] and unit[a] @ unit[b] >= 0.98]
    n, group = Counter(x for link in links for x in link), groups_of(unit, links)
    alone = [([0.0] * 16, 0), (None, 0), ([float("nan")] * 16, 0), ([None, *[1.0] * 15], 0), (rows[0][1], None), ([float("inf")] * 16, 1)]
    rows += [(1000 + k, v, label) for k, (v, label) in enumerate(alone)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in near_duplicate_vectors(vectors).collect()}
    assert got == {i: (n[i], g, i == g) for i, g in group.items()} | {1000 + k: (0, 1000 + k, True) for k in range(6)}
    assert near_duplicate_vectors(vectors.limit(0)).count() == 0


def test_repeated_lines_go_and_the_rest_stays(spark):
    rows = [(k, f"Home | Login \nown text {k}\n\nlast", "x") for k in range(3)] + [(3, "\thome | LOGIN", "x"), (4, None, "x"), (5, "ÉTÉ\nhome", "x"), (None, "last", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, line string")
    out = dedup_lines(docs, min_docs=4)
    assert out.columns == [*docs.columns, "line_dedup"]
    got = {r["doc_id"]: (r["text"], *r["line_dedup"]) for r in out.collect()}
    assert got == {
        **{k: (f"own text {k}\n", 4, 2) for k in range(3)},
        3: ("", 1, 1), 4: ("", 1, 0), 5: ("ÉTÉ\nhome", 2, 0), None: ("", 1, 1),
    }
    assert dedup_lines(docs.limit(0)).count() == 0


def test_repeated_lines_match_brute_force_also_in_very_long_texts(spark):
    """Random lines with odd white space, repeated rows, and ten copies of a text of 30,000 lines."""
    rng = random.Random(11)
    pieces = ["a", " A\t", "b b", "", "É", "é", "c\r"]
    rows = [(k, "\n".join(rng.choices([*pieces, f"own {k}"], k=rng.randrange(1, 9)))) for k in range(40)]
    long = "\n".join(f"line {k}" for k in range(30_000))
    rows += [(100 + k, long) for k in range(10)] + [(3, "b b"), (None, "b b"), (200, None)]

    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").replace("A", "a")

    holders = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    gone = {k for k, ids in holders.items() if k and len(ids) >= 10}
    wanted = Counter()
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if key(x) not in gone]
        wanted[i, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert Counter((r[0], r[1], *r[2]) for r in dedup_lines(docs, min_docs=10).collect()) == wanted


def test_fingerprints_follow_the_text(spark):
    rng = random.Random(1)
    common, content = ["the", "of", "and", "is"], [f"word{k}" for k in range(500)]
    texts = [" ".join(rng.choice(common if rng.random() < 0.4 else content) for _ in range(400)) for _ in range(8)]
    rows = [(k, t) for k, t in enumerate(texts)] + [(20, None), (21, ""), (22, "!!"), (23, "the of")]
    docs = with_next_document(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    rows = {r["doc_id"]: r for r in docs.withColumn("edited", F.concat(F.lit("new start "), "text")).select(
        "*", spot_signatures(F.col("edited")).alias("edited_spots")
    ).select("*", likeness(F.col("spots"), F.col("edited_spots")).alias("edited_like"),
             likeness(F.col("spots"), F.col("next_spots")).alias("next_like")).collect()}
    assert [rows[k]["next_text"] for k in (0, 6, 7, 20, 21, 22, 23)] == [texts[1], texts[7], "", "", "!!", "the of", texts[0]]
    assert all(rows[k]["edited_like"] > 0.9 and rows[k]["next_like"] < 0.1 for k in range(7))
    assert rows[20]["next_like"] == 1.0 and rows[21]["next_like"] == 0.0


def test_archive_restores_every_record(spark):
    long, short = "<p>" + "café " * 40, "<p>short"
    rows = [(5, "http://a/\r\nX: y", long), (2, "http://b", long), (9, None, long), (1, "http://c", short), (7, "http://d", short), (8, "http://e", None), (None, "http://f", long)]
    path = tempfile.mkdtemp(prefix="archive-") + "/pages"
    write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    got = {r["page_id"]: r for r in read_archive(spark, path).collect()}
    assert {k: (r["record_type"], r["refers_to"]) for k, r in got.items()} == {
        5: ("revisit", 2), 2: ("response", None), 9: ("revisit", 2), 1: ("response", None),
        7: ("response", None), 8: ("response", None), None: ("revisit", 2),
    }
    for page_id, _, html in rows:
        body, record = (html or "").encode(), bytes(got[page_id]["record"])
        assert got[page_id]["payload_digest"] == hashlib.sha256(body).hexdigest() and got[page_id]["payload_bytes"] == len(body)
        head, _, rest = record.partition(b"\r\n\r\n")
        length = int(head.split(b"Content-Length: ")[1].split(b"\r\n")[0])
        assert len(rest) == length + 4 and b"\r\nX: y" not in head
        assert got[page_id]["record_type"] == "revisit" or rest.endswith(body + b"\r\n\r\n")
    assert spark.read.parquet(f"{path}/payloads").count() == 3


@pytest.fixture(scope="module")
def documents(spark, folders):
    return spark.read.parquet(f"{folders['medium']}/documents.parquet")


def test_languages_of_held_out_documents(spark, documents):
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_language_model(documents.where(~held))
    found = documents.where(held).withColumn("found", predicted_language(F.col("text"), model))
    right, scores = found.select(F.avg((F.col("lang") == F.col("found.lang")).cast("int")), F.avg("found.score")).first()
    assert right > 0.97 and abs(right - scores) < 0.05
    assert (model.weights == 0).mean() > 0.3
    assert model.predict(None) == model.predict("12 %!") == ("und", 0.0)
    assert train_language_model(documents.limit(0)).predict("any text") == ("und", 0.0)


def test_archive_measures_payloads_on_the_restored_records(spark):
    path = tempfile.mkdtemp(prefix="measured-") + "/archive"
    write_archive(spark.createDataFrame([(1, "u", "page")], "page_id long, url string, html string"), path)
    listed = read_archive(spark, path).select("page_id", "payload_digest", "payload_bytes")
    plan = listed._jdf.queryExecution().optimizedPlan().toString()
    assert "sha2(" in plan.split("Join")[0] and "sha2(" not in plan.split("Join")[1]


def test_shingles_that_few_documents_share_are_known_as_frequent():
    texts = [f"own{k} words{k} of{k} text{k} one two three four five" for k in range(3)]
    counted = list(_repeated(5)(iter([pa.record_batch({"text": texts})])))
    assert [n for batch in counted for n in batch["n_docs"].to_pylist()] == [3]
