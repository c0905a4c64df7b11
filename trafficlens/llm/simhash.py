"""Near-duplicates by SimHash fingerprints and multi-index hashing.

Fingerprints of 64 bits are cut into two halves.  If two of them differ in at most
``k`` bits, one half differs in at most ``k // 2``; so every fingerprint looks up
all values within that small Hamming ball in a table of halves, and the
complete distance of each match is checked.  A half that very many
fingerprints share is not looked up: its fingerprints enumerate the ball
around the whole fingerprint instead, so work never grows with the square of a group.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.components import connected_components
from trafficlens.llm.storage import join_narrow, stored

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
HALF = 32
#: Fingerprints with one value of a half beyond which whole fingerprints are looked up.
CROWD = 500
#: Shingles whose bits are counted at once.
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bits set in more than half of the hashes of a text's word shingles.

    ASCII letters are lower-cased and words end at ASCII white space.  A text
    of fewer words than a shingle is one shingle; one without words gives zero.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    parts = zip(*(words[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, parts), repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK):
        block = hashes[at : at + BLOCK, None].view(np.uint8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each text as a signed 64-bit number."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return simhash(text)


def _ball(bits: int, radius: int) -> list[int]:
    """Masks of ``bits`` bits with at most ``radius`` set, as signed 64-bit numbers."""
    masks = [sum(1 << i for i in chosen) for n in range(radius + 1) for chosen in combinations(range(bits), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _around(value: Column, masks: list[int]) -> Column:
    near = F.from_json(F.lit(str(masks)), "array<long>")
    return F.explode(F.transform(near, lambda m: value.bitwiseXOR(m)))


def near_pairs(prints: DataFrame, max_bits: int = MAX_BITS, crowd: int = CROWD) -> DataFrame:
    """All pairs ``a < b`` of distinct fingerprints ``fp`` at most ``max_bits`` apart."""
    halves = (F.shiftrightunsigned("fp", HALF), F.col("fp").bitwiseAND((1 << HALF) - 1))
    # If the upper halves differ by more than max_bits // 2, the lower ones differ by fewer than the rest.
    radii = (max_bits // 2, max_bits - max_bits // 2 - 1)
    table = stored(
        prints.select("fp", F.posexplode(F.array(*halves)).alias("half", "value")), "fingerprint-halves"
    )
    crowded = stored(table.groupBy("half", "value").count().where(F.col("count") > crowd).drop("count"), "crowded-halves")
    probes = None
    for half, radius in enumerate(radii):
        if radius >= 0:
            near = table.where(F.col("half") == half).select(
                F.col("fp").alias("a"), "half", _around(F.col("value"), _ball(HALF, radius)).alias("value")
            )
            probes = near if probes is None else probes.unionByName(near)
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    sparse = join_narrow(table, crowded, ["half", "value"], "left_anti").withColumnRenamed("fp", "b")
    pairs = probes.join(sparse, ["half", "value"]).where((F.col("a") < F.col("b")) & (apart <= max_bits)).select("a", "b")
    if not crowded.isEmpty():
        members = join_narrow(table, crowded, ["half", "value"], "left_semi").select(F.col("fp").alias("a")).distinct()
        lookups = members.select("a", _around(F.col("a"), _ball(64, max_bits)).alias("b")).where("a != b")
        found = lookups.join(prints.select(F.col("fp").alias("b")), "b", "left_semi")
        pairs = pairs.unionByName(found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))
    return pairs.distinct()


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    crowd: int = CROWD,
) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every document.

    ``component_id`` is the smallest id that can be reached over links of at most
    ``max_bits`` differing bits.  Equal fingerprints are linked, those of texts
    without words (zero) too.  A NULL text counts as empty.  Rows without
    an id belong to the component of their fingerprint but never name it; a fingerprint
    that only such rows have links nothing.  Repeated rows stay repeated.
    """
    rows = stored(docs.select(id_col, fingerprints(F.col(text_col), shingle_words).alias("fp")), "fingerprints")
    classes = stored(rows.groupBy("fp").agg(F.min(id_col).alias("node")).where("node is not null"), "distinct-fingerprints")
    names = classes.select(F.col("fp").alias("a"), F.col("node").alias("x")), classes.select(F.col("fp").alias("b"), F.col("node").alias("y"))
    links = near_pairs(classes.select("fp"), max_bits, crowd).join(names[0], "a").join(names[1], "b")
    groups = connected_components(links.select(F.col("x").alias("a"), F.col("y").alias("b")))
    linked = classes.join(groups, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return join_narrow(rows, stored(linked, "components"), "fp", "left").select(
        id_col, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
