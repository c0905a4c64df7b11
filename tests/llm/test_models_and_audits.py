"""Language scores, filter interactions and vector clusters against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from trafficlens.llm import filter_audit, language_model, subvector_clusters
from trafficlens.llm.language_model import StateModel


def _small_model(rng, states=3, classes=5) -> StateModel:
    def rows(*shape):
        table = rng.random(shape)
        return table / table.sum(axis=-1, keepdims=True)

    return StateModel(rows(states), rows(states, states), rows(states, classes).T)


def _paths(model, codes):
    """Probability of each path of states through a sequence."""
    for path in itertools.product(range(len(model.start)), repeat=len(codes)):
        p = model.start[path[0]] * math.prod(model.moves[a, b] for a, b in zip(path, path[1:]))
        yield path, p * math.prod(model.emits[c, s] for c, s in zip(codes, path))


def test_likelihood_and_expected_counts_sum_over_all_paths():
    rng = np.random.default_rng(1)
    model = _small_model(rng)
    sequences = [rng.integers(5, size=n) for n in (6, 4, 4, 1)]
    codes, lengths = np.concatenate(sequences), np.array([len(s) for s in sequences])
    totals, counts = [], np.zeros((1 + 3 + 5, 3))
    for seen in sequences:
        paths = list(_paths(model, seen))
        total = sum(p for _, p in paths)
        totals.append(math.log10(total))
        for path, p in paths:
            counts[0, path[0]] += p / total
            for a, b in zip(path, path[1:]):
                counts[1 + a, b] += p / total
            for c, s in zip(seen, path):
                counts[4 + c, s] += p / total
    assert language_model.log10_likelihoods(model, codes, lengths) == pytest.approx(totals)
    assert language_model.expected_counts(model, codes, lengths) == pytest.approx(counts)


def _two_tongues(n):
    """Made-up texts, each of words from one of two lists only."""
    rng = random.Random(2)
    lists = [["".join(rng.choices(letters, k=rng.randint(1, 5))) for _ in range(300)] for letters in ("abcde", "vwxyz")]
    return [" ".join(rng.choices(lists[i % 2], k=rng.randint(20, 60))) for i in range(n)]


@pytest.mark.parametrize("frequent", [1, 150, 1 << 17])
def test_token_frequencies_equal_brute_force(spark, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", frequent)
    texts = [*_two_tongues(60), "New WORDS é\x0bÉ\t here", "", " \n", None, "new new new"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("key", F.lit("x"))
    rows = language_model.language_scores(docs, F.col("doc_id") % 3 != 1).orderBy("doc_id").collect()
    tokens = [[*(t or "").encode().lower().split(), b""] for t in texts]
    seen = Counter(w for i, words in enumerate(tokens) if i % 3 != 1 for w in words)
    total = sum(seen.values())
    assert len(rows) == len(texts)
    for row, words in zip(rows, tokens):
        base = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in words)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(words), sum(w in seen for w in words), total)
        assert row["base_score"] == pytest.approx(base)


def test_states_learn_what_single_tokens_cannot(spark):
    docs = spark.createDataFrame(list(enumerate(_two_tongues(400))), "doc_id int, text string")
    scores = language_model.language_scores(docs, F.col("doc_id") % 5 != 0).where(~F.col("training"))
    gain = scores.agg((F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")).alias("gain")).first()["gain"]
    assert gain > 0.2  # telling the lists apart is worth log10(2) = 0.3 a token


def test_language_scores_without_training_rows(spark):
    docs = spark.createDataFrame([(None, None), (1, "a b"), (1, "a b")], "doc_id int, text string")
    rows = language_model.language_scores(docs, F.lit(None).cast("boolean")).collect()
    assert len(rows) == 3 and all(r["base_score"] == 0 and math.isfinite(r["score"]) for r in rows)
    assert language_model.language_scores(docs.limit(0), F.lit(True)).count() == 0


def _applied(rows, order):
    """Steps of one order of filters, by removing documents one filter after the other."""
    left = rows
    for step, name in enumerate(order, 1):
        gone = [r for r in left if name in r["fails"]]
        left = [r for r in left if name not in r["fails"]]
        fails = sum(name in r["fails"] for r in rows)
        alone = sum(r["fails"] == {name} for r in rows)
        yield step, len(left), len(gone), fails - len(gone), alone, sum(r["good"] for r in gone), sum(r["toxic"] for r in gone)


def test_filter_audit_equals_applying_the_filters(spark):
    rng = random.Random(3)
    words = [f"w{k}" for k in range(200)] + ["A", "B#", "é"]
    texts = [" ".join(rng.choices(words[: rng.choice([30, 203])], k=rng.randint(40, 70))) for _ in range(60)]
    texts += [*texts[:15], "", None, "", "X" * 10]
    docs = [(i, t, rng.choice(["a", "b", None, ""])) for i, t in enumerate(texts)]
    docs += [docs[3], (None, texts[5], "a")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 70, 2)] + [(4, 1, 1), (None, 1, 1)]

    first = {}
    for i, text, _ in docs:
        if i is not None:
            first[text or ""] = min(first.get(text or "", i), i)
    parts = {}
    for i, text, part in docs:
        text = text or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(found) < 50,
            "B": 100 * len(set(found)) < 65 * len(found),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": i is not None and i > first[text],
        }
        marks = [(q, t) for j, q, t in labels if j == i and i is not None]
        row = {"fails": {k for k, v in fails.items() if v}, "good": any(q == 1 for q, _ in marks), "toxic": any(t == 1 for _, t in marks)}
        parts.setdefault(part or "", []).append(row)
    want = {}
    for part, rows in parts.items():
        shares = Counter()
        for order in itertools.permutations("ABCDE"):
            for step, *figures in _applied(rows, order):
                want[part, "".join(order), step] = figures
                shares[order[step - 1]] += figures[1]
        for (name, order, step), figures in want.items():
            if name == part:
                figures.append(shares[order[step - 1]])

    table = spark.createDataFrame(docs, "doc_id int, text string, source string").withColumn("mask", F.lit("x"))
    masks = filter_audit.failure_masks(table, F.col("source"))
    marks = spark.createDataFrame(labels, "doc_id int, quality int, toxic int")
    result = filter_audit.filter_interactions(filter_audit.count_by_mask(masks, marks)).collect()
    assert {tuple(r)[:3]: list(r)[3:] for r in result} == want and len(result) == len(want)
    empty = filter_audit.failure_masks(table.limit(0), F.col("source"))
    assert filter_audit.filter_interactions(filter_audit.count_by_mask(empty, marks)).count() == 0


@pytest.mark.parametrize("dimensions, clusters", [(4, 5), (3, 4), (4, 60)])
def test_clusters_equal_brute_force(spark, monkeypatch, dimensions, clusters):
    rng = random.Random(4)
    rows = [(i, [rng.choice([-0.5, 0.1, 0.3, rng.gauss(0, 1)]) for _ in range(dimensions)]) for i in range(50)]
    odd = [(90, None), (91, [0.1]), (92, [0.1] * (dimensions - 1) + [None]), (93, [math.nan] * dimensions), (94, [math.inf] * dimensions)]
    rows += [rows[7], (95, rows[7][1])]
    vectors = np.array([[math.floor(64 * x) for x in v] for _, v in rows])

    def digest(row):
        return hashlib.sha256(f"1:{row[0]}".encode()).hexdigest()

    chosen = sorted(range(len(rows)), key=lambda k: digest(rows[k]))[:clusters]
    centroids = [vectors[k].tolist() for k in chosen]

    def assign():
        found = []
        for v in vectors.tolist():
            apart = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]
            found.append((apart.index(min(apart)), min(apart)))
        return found

    for _ in range(3):
        found = assign()
        for c in range(len(centroids)):
            members = [v for v, (own, _) in zip(vectors.tolist(), found) if own == c]
            if members:
                centroids[c] = [sum(x) // len(members) for x in zip(*members)]
    found = assign()
    inertia = Counter()
    for c, d in found:
        inertia[c] += d
    want = sorted((i, c, d, inertia[c], sum(inertia.values()), centroids[c]) for (i, _), (c, d) in zip(rows, found))
    table = spark.createDataFrame(rows + odd, "vec_id int, embedding array<double>").withColumn("cluster", F.lit("x"))
    result = subvector_clusters.cluster_vectors(table, dimensions=dimensions, clusters=clusters)
    assert sorted(tuple(r) for r in result.collect()) == want


def test_clusters_of_nothing_and_of_huge_numbers(spark):
    table = spark.createDataFrame([(1, [1e300, 0.0]), (2, [-1e300, 0.0])], "vec_id int, embedding array<double>")
    assert subvector_clusters.cluster_vectors(table.limit(0), dimensions=2).count() == 0
    assert {r["distance"] for r in subvector_clusters.cluster_vectors(table, dimensions=2).collect()} == {0}
