"""Typing rules against a plain-Python reading of the same rules, on random text."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from trafficlens.functions.typing import parse_int, parse_timestamp

INT_RE = re.compile(r"[+-]?[0-9]+")
TS_RE = re.compile(
    r"([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?"
)


def python_int(text):
    if text is None:
        return None
    t = text.strip(" \t\n\x0b\f\r")
    if not INT_RE.fullmatch(t):
        return None
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


def python_timestamp(text):
    if text is None:
        return None
    m = TS_RE.fullmatch(text.strip(" \t\n\x0b\f\r"))
    if not m:
        return None
    y, mo, d, h, mi, s = (int(g) for g in m.groups()[:6])
    frac = (m.group(7) or ".")[1:]
    try:
        return dt.datetime(y, mo, d, h, mi, s, int(frac.ljust(6, "0")) if frac else 0)
    except ValueError:
        return None


def random_int_text(rnd):
    # Made-up field text for this test: digits with signs, spaces, dots, letters.
    parts = [rnd.choice(["", "+", "-", " ", "  "]), "".join(rnd.choice("0123456789") for _ in range(rnd.randint(0, 12)))]
    parts.append(rnd.choice(["", "", " ", ".5", "e3", "x", "١", "\t"]))
    return "".join(parts)


def random_ts_text(rnd):
    # Made-up timestamp text: valid shapes, impossible dates, odd separators and zones.
    y, mo, d = rnd.randint(0, 9999), rnd.randint(0, 13), rnd.randint(0, 32)
    h, mi, s = rnd.randint(0, 25), rnd.randint(0, 61), rnd.randint(0, 61)
    sep = rnd.choice(["T", " ", "t", "  "])
    frac = rnd.choice(["", "", ".5", ".123456", ".1234567", "."])
    zone = rnd.choice(["", "", "Z", "+09:00", "-05:30", "+0900", "z", " UTC"])
    pad = rnd.choice(["", "", " ", "  "])
    width = rnd.choice([2, 2, 2, 1])
    return f"{pad}{y:04d}-{mo:0{width}d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{frac}{zone}{pad}"


def test_integer_and_timestamp_rules_match_python(spark):
    rnd = random.Random(2026)
    texts = [(random_int_text(rnd), random_ts_text(rnd)) for _ in range(3000)] + [(None, None)]
    df = spark.createDataFrame(texts, "i string, t string")
    got = df.select("i", "t", parse_int("i").alias("iv"), parse_timestamp("t").alias("tv")).collect()
    for r in got:
        assert r["iv"] == python_int(r["i"]), r["i"]
        assert r["tv"] == python_timestamp(r["t"]), r["t"]
    assert any(r["tv"] is not None for r in got) and any(r["iv"] is not None for r in got)


def test_typing_counts_valid_shapes(spark):
    df = spark.createDataFrame([("2024-02-29 23:59:59.999999+14:00",), ("2023-02-29T00:00:00",)], "t string")
    assert [r[0] for r in df.select(parse_timestamp(F.col("t"))).collect()] == [
        dt.datetime(2024, 2, 29, 23, 59, 59, 999999),
        None,
    ]
