"""Exact duplicates: equal texts, found by a 128-bit hash and confirmed byte by byte.

Only hashes and ids are shuffled for the whole corpus.  Texts move for rows
whose hash occurs twice or more, and copies within one task collapse before
they are sent, so a text that fills a third of the corpus costs one row a task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.storage import join_narrow, stored

MARKS = ("keep_id", "group_size", "kept")
# Working columns; their names keep clear of the columns that documents carry.
HASH, TEXT, TEXTS = "_content_hash", "_content", "_texts_with_hash"


def content_hash(text: Column) -> Column:
    """The 16 bytes that stand for a text while groups are formed."""
    return F.unhex(F.md5(text))


def mark_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
    hash_of: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """``docs`` with, for every row, the id that represents its text.

    Adds ``keep_id`` (the smallest or largest id among equal texts, by
    ``keep``), ``group_size`` (rows with that text) and ``kept`` (whether the
    row's own id is the kept one).  Columns of these names, in any case, are replaced.

    A NULL text counts as empty.  NULL ids lose against any other id; a text
    whose rows all lack an id has a NULL ``keep_id`` and keeps them.  Rows that
    repeat the kept id are all kept.  An empty table gives an empty result.
    Texts that share a hash without being equal form groups of their own.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    best = F.min if keep == "smallest" else F.max
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.drop(*MARKS).withColumn(TEXT, text).withColumn(HASH, hash_of(F.col(TEXT)))

    sizes = rows.groupBy(HASH).agg(F.count("*").alias("n"))
    repeated = stored(sizes.where("n > 1").select(HASH), "repeated-hashes")
    copies = join_narrow(rows.select(F.col(id_col).alias("id"), HASH, TEXT), repeated, HASH, "left_semi")
    texts = copies.groupBy(HASH, TEXT).agg(best("id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = stored(
        texts.groupBy(HASH).agg(
            F.count("*").alias(TEXTS), F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size")
        ),
        "groups-by-hash",
    )
    marked = join_narrow(rows, groups, HASH, "left")
    colliding = groups.where(F.col(TEXTS) > 1).select(HASH)
    if not colliding.isEmpty():
        by_text = stored(join_narrow(texts, colliding, HASH, "left_semi"), "colliding-texts")
        apart = rows.join(by_text, [HASH, TEXT], "inner")
        marked = marked.where(F.coalesce(TEXTS, F.lit(1)) == 1).drop(TEXTS).unionByName(apart, allowMissingColumns=True)
    own = F.col(id_col)
    single = F.col("group_size").isNull()
    return marked.select(
        *[F.col(f"`{c}`") for c in docs.columns if c.lower() not in MARKS],
        F.when(single, own).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (single | own.eqNullSafe(F.col("keep_id"))).alias("kept"),
    )
