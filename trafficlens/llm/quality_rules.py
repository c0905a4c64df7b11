"""Quality rules: text statistics and a log-likelihood ratio of hashed n-grams.

Two multinomials over hashed word and word-pair buckets are counted: one from
trusted documents, one from the whole corpus.  A document's score is its mean
log ratio between the two, so text made of things that trusted documents
hardly ever contain scores far below zero whatever its length.  Everything is
built from Spark SQL functions; a verdict needs nothing but the row itself.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.storage import join_narrow, stored

BUCKETS = 10_000
#: A document is kept when its mean log ratio is at least this (natural log).
THRESHOLD = -0.25
#: Log ratios are rounded to this part, so sums do not depend on their order.
UNIT = 1e-4

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

SPACE = " \t\n\x0b\f\r"
SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: Runs of letters and digits, and runs of anything else that is not a space.
PIECES = r"[\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}\s]+"

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
VERDICTS = ("base_failed", "target_ratio", "kept")


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACES))


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add word, symbol, repeated-line and repeated-word counts of each whole text.

    ``n_repeat_words`` counts the words that lie in a three-word window found at
    least twice in the text.  Windows are compared by 64-bit hashes; they are
    sorted only in texts that hold a repeated one.  A NULL text counts as empty.
    Working columns begin with ``_rules_``; all others come back.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != "")
    step1 = docs.drop(*STATISTICS).withColumns({"_rules_words": _words(text), "_rules_lines": lines})
    words = F.col("_rules_words")
    windows = F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)),
    )
    step2 = step1.withColumns(
        {
            "n_words": F.size(words).cast("long"),
            "word_chars": F.length(F.array_join(words, "")).cast("long"),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
            "n_dup_lines": (F.size("_rules_lines") - F.size(F.array_distinct("_rules_lines"))).cast("long"),
            "_rules_windows": windows,
        }
    )
    repeats = F.size(F.array_distinct("_rules_windows")) < F.size("_rules_windows")
    by_hash = F.sort_array(F.transform("_rules_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    step3 = step2.withColumn("_rules_sorted", F.when(repeats, by_hash))
    pairs = F.col("_rules_sorted")
    twice = F.transform(
        pairs,
        lambda p, i: F.when(
            p["h"].eqNullSafe(F.get(pairs, i - 1)["h"]) | p["h"].eqNullSafe(F.get(pairs, i + 1)["h"]), p["i"]
        ),
    )
    step4 = step3.withColumn("_rules_starts", F.sort_array(F.filter(twice, lambda i: i.isNotNull())))
    starts = F.col("_rules_starts")
    covered = F.aggregate(
        F.transform(starts, lambda s, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - s, F.lit(3)))),
        F.lit(0),
        lambda total, n: total + n,
    )
    return step4.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop(
        "_rules_words", "_rules_lines", "_rules_windows", "_rules_sorted", "_rules_starts"
    )


def gram_buckets(text: Column) -> Column:
    """Buckets of every word piece and of every two pieces in a row."""
    pieces = F.regexp_extract_all(text, F.lit(PIECES), F.lit(0))
    both = F.transform(
        F.arrays_zip(pieces.alias("a"), F.slice(pieces, 2, 2**31 - 1).alias("b")),
        lambda p: F.array(F.pmod(F.xxhash64(p["a"]), F.lit(BUCKETS)), F.pmod(F.xxhash64(p["a"], p["b"]), F.lit(BUCKETS))),
    )
    return F.flatten(both)


def target_weights(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> list[int]:
    """Log ratios of trusted to corpus frequency for each bucket, in units of ``UNIT``.

    ``trusted`` holds the ids of trusted documents.  The counts cover every
    document; only one row a bucket reaches the driver.  Without trusted text
    all ratios are zero.
    """
    ids = stored(trusted.select(F.col(id_col)).where(F.col(id_col).isNotNull()).distinct(), "trusted-ids")
    marked = join_narrow(
        docs.select(F.col(id_col), F.col(text_col).alias("_rules_text")), ids.withColumn("_rules_trusted", F.lit(1)), id_col, "left"
    )
    counts = (
        marked.select("_rules_trusted", F.explode(gram_buckets(F.col("_rules_text"))).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("all"), F.count("_rules_trusted").alias("trusted"))
        .collect()
    )
    corpus, target = sum(r["all"] for r in counts), sum(r["trusted"] for r in counts)
    weights = [0] * BUCKETS
    if target:
        for r in counts:
            ratio = (r["trusted"] + 1) / (target + BUCKETS) * (corpus + BUCKETS) / (r["all"] + 1)
            weights[r["bucket"]] = round(math.log(ratio) / UNIT)
    return weights


def with_quality(docs: DataFrame, weights: list[int], text_col: str = "text") -> DataFrame:
    """Add the statistics and the verdict on every document.

    ``base_failed`` marks texts of fewer than 50 words or with over half of the
    words repeated; ``target_ratio`` is the mean log ratio (zero for a text
    without words); ``kept`` needs a text that did not fail and whose ratio
    reaches ``THRESHOLD``.  Columns of these names are replaced.
    """
    table = F.from_json(F.lit(json.dumps(weights)), "array<int>")
    text = F.coalesce(F.col(text_col), F.lit(""))
    scored = with_statistics(docs.drop(*VERDICTS), text_col).withColumn("_rules_grams", gram_buckets(text))
    total = F.aggregate("_rules_grams", F.lit(0).cast("long"), lambda sum_, g: sum_ + F.get(table, g.cast("int")))
    ratio = F.when(F.size("_rules_grams") > 0, total * UNIT / F.size("_rules_grams")).otherwise(0.0)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    # Always true.  A filter on the verdict stays above it; pushed down, it would compute every step again.
    evaluated = F.monotonically_increasing_id() >= 0
    return (
        scored.withColumns({"base_failed": failed, "target_ratio": ratio})
        .drop("_rules_grams")
        .withColumn("kept", ~F.col("base_failed") & (F.col("target_ratio") >= THRESHOLD) & evaluated)
    )
