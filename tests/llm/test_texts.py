"""Personal data, quality rules and the quality model on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from trafficlens.llm import personal_data, quality_model, quality_rules
from trafficlens.llm.personal_data import Span, find_personal_data, mask

# All addresses and numbers below are made up for the tests.
DISGUISED = [
    ("write to jane [at] mail (dot) example now", "jane [at] mail (dot) example", "email"),
    ("write to jane at mail dot example now", "jane at mail dot example", "email"),
    ("mail jаne@mаil.example", "jаne@mаil.example", "email"),
    ("call +１ 555 010 ９９８７ today", "+１ 555 010 ９９８７", "phone"),
    ("call plus one five five five zero one zero nine nine now", "plus one five five five zero one zero nine nine", "phone"),
    ("host 10 dot 0 dot 0 dot 7 is up", "10 dot 0 dot 0 dot 7", "ip"),
    ("card 4111​1111​1111​1111.", "4111​1111​1111​1111", "card"),
    # Only a part is disguised.
    ("call +1 555 five 10 9987 today", "+1 555 five 10 9987", "phone"),
    ("call +1 (five five) 5 010 99 eight seven, please", "+1 (five five) 5 010 99 eight seven", "phone"),
    ("call plus one 555 010 9987 today", "plus one 555 010 9987", "phone"),
    ("card 4111 one 111 1111 111 one.", "4111 one 111 1111 111 one", "card"),
    ("host 10 dot one six dot 0 [dot] seven is up", "10 dot one six dot 0 [dot] seven", "ip"),
    ("host one [dot] two [dot] three [dot] four is up", "one [dot] two [dot] three [dot] four", "ip"),
    ("write to jane at mail [dot] example now", "jane at mail [dot] example", "email"),
    ("write to jane at mail.example dot com now", "jane at mail.example dot com", "email"),
    ("write to jane at mail dot example.com now", "jane at mail dot example.com", "email"),
    ("write to jane at mail(.)example now", "jane at mail(.)example", "email"),
    ("write to jane at mail．example now", "jane at mail．example", "email"),
]


@pytest.mark.parametrize("text, found, kind", DISGUISED)
def test_disguises_map_back_to_the_source(text, found, kind):
    _, added = find_personal_data(text)
    assert Span(kind, text.index(found), text.index(found) + len(found)) in added


@pytest.mark.parametrize("text", ["meet me at home", "one two", "a dot b", "Привет, как дела?", "", None, "x" * 100_000])
def test_ordinary_text_is_left_alone(text):
    assert find_personal_data(text) == ([], [])


@pytest.mark.parametrize(
    "text",
    ["call +1 555 010 9987. One of us is in", "ask one two@mail.example", "jane@mail.one two", "we met at mail.example", "at 5 one or two"],
)
def test_numbers_in_prose_add_nothing(text):
    assert find_personal_data(text)[1] == []


def test_plain_identifiers_equal_their_patterns():
    rng = random.Random(3)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for _ in range(3000):
        text = "".join(rng.choices("a1.@-% 2", k=25))
        want = [("email", *m.span()) for m in email.finditer(text)]
        want += [("ip", *m.span()) for m in ip.finditer(text) if all(int(x) < 256 for x in m[0].split("."))]
        assert [s for s in personal_data.identifiers(text) if s.kind in ("email", "ip")] == want


def test_long_digit_runs_take_linear_time():
    assert personal_data.identifiers("1" * 200_000 + "@" * 1000 + "." * 1000) == []


def test_many_identifiers_and_a_disguise_take_linear_time():
    plain, added = find_personal_data("\u200b" + " ".join(f"u{i}@mail.example" for i in range(100_000)))
    assert len(plain) == 100_000 and added == []


def test_cards_and_phones_equal_their_patterns():
    def luhn(digits):
        doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    rng = random.Random(9)
    card, phone, found = re.compile(r"[0-9]([\x20-]?[0-9])+"), re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), Counter()
    for _ in range(3000):
        text = "".join(rng.choices(["4", "1", "0", "7", " ", "-", "+", "(", ")", ".", "x", "123", "4111 1111 1111 111"], k=14))
        digits = {m.span(): re.sub("[^0-9]", "", m[0]) for p in (card, phone) for m in p.finditer(text)}
        want = [("card", *m.span()) for m in card.finditer(text) if 16 <= len(digits[m.span()]) <= 19 and luhn(digits[m.span()])]
        want += [("phone", *m.span()) for m in phone.finditer(text) if 8 <= len(digits[m.span()]) <= 15]
        assert [s for s in personal_data.identifiers(text) if s.kind in ("card", "phone")] == want
        found.update(kind for kind, *_ in want)
    assert min(found["card"], found["phone"]) > 50


def test_masking(spark):
    assert mask("a b c", [Span("ip", 0, 3), Span("card", 2, 5)]) == "<ip>"
    docs = spark.createDataFrame([("at a@b.example ok",), (None,), ("",)], "text string")
    assert [r[0] for r in docs.select(personal_data.masked_text(F.col("text"))).collect()] == ["at <email> ok", None, ""]


def test_text_statistics_equal_brute_force(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices(["a", "b", "é", " ", " ", "\n", "\t", "#"], k=rng.randint(0, 80))) for _ in range(150)]
    texts += [None, "", " \n ", "a", "a b", "x y z " * 40]
    want = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = Counter(x for x in (t or "").split("\n") if x.strip())
        chars, symbols = sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t or ""))
        want.append((len(words), chars, symbols, sum(n - 1 for n in lines.values()), len(repeated)))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, n_words string")
    rows = quality_rules.with_statistics(docs).orderBy("doc_id").select(*quality_rules.STATISTICS).collect()
    assert [tuple(r) for r in rows] == want


def _corpus():
    """Made-up prose with a label of 1, and the same words drowned in symbols with a label of 0."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(200)]
    rows = []
    for i in range(300):
        text = rng.choices(words, k=80)
        good = i % 3 > 0
        rows.append((i, " ".join(text if good else [w + "%%" for w in text]), int(good)))
    return rows


def test_log_ratio_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(quality_rules, "BUCKETS", 50)
    rows = [(i, t) for i, t, _ in _corpus()[:40]] + [(100, ""), (101, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string").withColumn("_words", F.lit("own"))
    judged = quality_rules.with_quality(docs, quality_rules.target_weights(docs, docs.where("doc_id < 10").select("doc_id")))
    grams = {r["doc_id"]: r["g"] for r in docs.select("doc_id", quality_rules.gram_buckets(F.coalesce("text", F.lit(""))).alias("g")).collect()}
    corpus = Counter(g for own in grams.values() for g in own)
    target = Counter(g for i, own in grams.items() if i < 10 for g in own)
    for row in judged.collect():
        own = grams[row["doc_id"]]
        ratios = [
            np.log((target[g] + 1) / (target.total() + 50)) - np.log((corpus[g] + 1) / (corpus.total() + 50)) for g in own
        ]
        assert row["target_ratio"] == pytest.approx(np.mean(ratios) if own else 0, abs=1e-4)
        assert row["_words"] == "own"


def test_quality_rules_tell_noise_from_prose(spark):
    rows = _corpus()
    docs = spark.createDataFrame([*rows, (None, None, 0)], "doc_id int, text string, quality int")
    weights = quality_rules.target_weights(docs, docs.where("quality = 1 and doc_id < 150").select("doc_id"))
    judged = quality_rules.with_quality(docs, weights)
    assert {(r["quality"], r["kept"]) for r in judged.select("quality", "kept").distinct().collect()} == {(1, True), (0, False)}
    assert judged.where("kept").count() == 200
    nothing = quality_rules.target_weights(docs, docs.select("doc_id").limit(0))
    assert set(nothing) == {0}


def test_quality_model_on_held_out_rows(spark):
    rows = _corpus()
    docs = spark.createDataFrame([*[r[:2] for r in rows], (None, None)], "doc_id int, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i % 5] + [(None, 1), (5, None)], "doc_id int, quality int")
    model = quality_model.fit_quality_model(docs, labels)
    scored = docs.select("doc_id", quality_model.quality_score(docs, model).alias("score")).collect()
    scores = {r["doc_id"]: r["score"] for r in scored}
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == len(rows) + 1
    held = [(scores[i] >= 0.5) == q for i, _, q in rows if i % 5 == 0]
    assert np.mean(held) > 0.95


def test_quality_model_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id int, text string")
    model = quality_model.fit_quality_model(docs, spark.createDataFrame([], "doc_id int, quality int"))
    assert docs.select(quality_model.quality_score(docs, model)).first()[0] == pytest.approx(0.5, abs=0.4)
