"""Exact and near duplicates, and repeated passages, against brute force."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from trafficlens.llm import exact_dedup, simhash, substring_dedup
from trafficlens.llm.components import connected_components

DOCS = "doc_id long, text string, kept string"
# Made up: ties, repeated rows, missing ids and texts, and a column named like a result.
ODD = [(1, "a b"), (2, "a b"), (2, "a b"), (3, None), (4, ""), (None, "a b"), (None, "alone"), (5, "a  b"), (6, "é" * 5000)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in ODD], DOCS)


@pytest.mark.parametrize("hash_of", [exact_dedup.content_hash, lambda text: F.lit(b"same")], ids=["md5", "all collide"])
@pytest.mark.parametrize("keep, best", [("smallest", min), ("largest", max)])
def test_exact_duplicates(odd, keep, best, hash_of):
    rows = exact_dedup.mark_exact_duplicates(odd, keep=keep, hash_of=hash_of).collect()
    groups = {t or "": [i for i, u in ODD if (u or "") == (t or "")] for _, t in ODD}
    want = []
    for i, t in ODD:
        ids = groups[t or ""]
        kept = best((x for x in ids if x is not None), default=None)
        want.append((i, t, kept, len(ids), i == kept))
    assert Counter(tuple(r) for r in rows) == Counter(want)


def test_extra_columns_keep_their_values(spark):
    names = ["texts", "n", "id", "count", "text_sha256", "a.b"]
    docs = spark.createDataFrame([(1, "x", *names), (2, "x", *names)], ["doc_id", "text", *names])
    rows = sorted(map(tuple, exact_dedup.mark_exact_duplicates(docs).collect()))
    assert rows == [(1, "x", *names, 1, 2, True), (2, "x", *names, 1, 2, False)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert exact_dedup.mark_exact_duplicates(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert substring_dedup.remove_repeated_passages(none).count() == 0


@pytest.mark.parametrize("crowd", [500, 2])
def test_near_pairs_equal_all_comparisons(spark, crowd):
    rng = random.Random(1)
    seeds = [rng.getrandbits(64) for _ in range(6)]
    prints = {s ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for s in seeds for _ in range(20)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    found = simhash.near_pairs(spark.createDataFrame([(p,) for p in signed], "fp long"), 2, crowd).collect()
    want = {
        (min(a, b), max(a, b)) for a, b in itertools.combinations(signed, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2
    }
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_near_duplicates_of_odd_rows(odd):
    rows = simhash.near_duplicates(odd).collect()
    assert len(rows) == len(ODD)
    groups = {(r["doc_id"], r["component_id"]) for r in rows}
    assert {(1, 1), (2, 1), (None, 1), (5, 1), (3, 3), (4, 3), (6, 6)} <= groups
    assert {r["fingerprint"] for r in rows if r["doc_id"] in (3, 4)} == {"0" * 16}


def test_fingerprint_follows_its_definition():
    import xxhash

    text = "One two\tTHREE four\n\x0bfive é"
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in ("one two three", "two three four", "three four five", "four five é")]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 2)
    assert simhash.fingerprint(text) == want


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    want = {n: 1 for n in range(1, 41)} | {n: 100 for n in range(100, 130)} | {200: 200, 201: 200}
    assert found == want


@pytest.mark.parametrize("bits", [64, 6])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, bits):
    """Also with so few bits that most windows share a hash without being equal, and with many buckets."""
    monkeypatch.setattr(substring_dedup, "BUCKET_BYTES", 40)
    rng = random.Random(2)
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 60))) for _ in range(60)] + [None, "", "a b", "x y z " * 9]
    size = 6
    words = [(t or "").split() for t in texts]
    starts = Counter(tuple(w[k : k + size]) for w in words for k in range(len(w) - size + 1))
    want = {}
    for i, w in enumerate(words):
        gone = {k + j for k in range(len(w) - size + 1) if starts[tuple(w[k : k + size])] > 1 for j in range(size)}
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    rows = substring_dedup.remove_repeated_passages(docs, window_words=size, hash_bits=bits).collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == want


def test_repeated_rows_repeat_their_passages(spark):
    rows = [(None, "a b c d"), (None, "a b c d"), (None, "e f g h"), (1, "i j k l"), (1, "i j k l")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for parts in (1, 5):
        found = substring_dedup.remove_repeated_passages(docs.repartition(parts), window_words=3).collect()
        assert Counter(tuple(r) for r in found) == Counter(
            [(None, 4, 4, "")] * 2 + [(None, 4, 0, "e f g h")] + [(1, 4, 4, "")] * 2
        )


def test_pipeline_keeps_one_row_of_each_text(spark):
    # Made up: a batch loaded twice, rows without ids, and one id on different texts.
    long = " ".join(f"w{k}" for k in range(400))
    rows = [(1, "a b c"), (2, "a b c"), (3, "d e f"), (None, "g h i"), (None, None), (None, "")] * 2
    rows += [(None, "d e f"), (3, long), (None, long.upper()), (4, long + " "), (1, "j k l"), (None, "M n o"), (None, "m N o")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    exact = corpus_pipeline.drop_copies(spark, docs, "")
    found = Counter((r["doc_id"], r["text"] or "") for r in exact.collect())
    once = [(2, "a b c"), (3, "d e f"), (None, "g h i"), (None, "")]
    assert found == Counter([*once, *rows[13:]])
    near = Counter((r["doc_id"], (r["text"] or "").lower()) for r in corpus_pipeline.drop_near_copies(spark, exact, "").collect())
    assert near == Counter([*once, (3, long), (1, "j k l"), (None, "m n o")])


def test_places_survive_packing():
    rng = np.random.default_rng(1)
    rows = [np.sort(rng.choice(1 << 31, n, replace=False)) for n in (1, 5, 300, 2)]
    sizes = np.array([len(r) for r in rows])
    packed = substring_dedup.pack_places(np.concatenate(rows), sizes)
    assert substring_dedup.unpack_places(packed, sizes).tolist() == np.concatenate(rows).tolist()
