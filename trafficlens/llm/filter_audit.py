"""How quality filters interact: what each one removes in every order they can be applied in.

Each document gets a mask of the filters it fails, and documents are counted by mask.
A walk through all sets of filters in Gray-code order switches one filter on or off at a
time.  It keeps, for each mask, how many of its failures are switched on, and the documents
that still pass.  What any filter removes at any step of any order is then the difference
between two of the stored sets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.exact_dedup import mark_exact_duplicates
from trafficlens.llm.storage import join_narrow, stored

MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
SYMBOLS = re.compile(r"[#$%&*|]")
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))

#: Too short, repetitive, shouting, with symbols, and an exact copy of an earlier document.
FILTERS = "ABCDE"
COPY = FILTERS.index("E")

COUNTED = ("n", "good", "toxic")
STEPS = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def text_failures(text: str | None) -> int:
    """Mask of the filters that a text fails on its own; bit k stands for the k-th filter."""
    text = text or ""
    packed = text.encode()
    words = packed.split()
    capitals = len(packed) - len(packed.translate(None, CAPITALS))
    failed = (
        len(words) < MIN_WORDS,
        100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
        100 * capitals > MAX_CAPITALS_PERCENT * len(text),
        SYMBOLS.search(text) is not None,
    )
    return sum(bit << k for k, bit in enumerate(failed))


def failure_masks(docs: DataFrame, part: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, part, mask)`` of every document.

    A document is a copy if a smaller id has the same text.  Rows without an id have no
    smaller one, and rows that share the smallest id are no copies.  A NULL text counts as empty.
    """

    @F.pandas_udf("int")
    def failed(texts: pd.Series) -> pd.Series:
        return texts.map(text_failures)

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(part.cast("string"), F.lit("")).alias("part"), F.col(text_col).alias("text"))
    marked = mark_exact_duplicates(rows, "id", "text")
    copied = F.coalesce(F.col("id") > F.col("keep_id"), F.lit(False)).cast("int")
    return marked.select("id", "part", failed("text").bitwiseOR(F.shiftleft(copied, COPY)).alias("mask"))


def count_by_mask(masks: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``(part, mask, n, good, toxic)``: documents with each mask, and those labelled good or toxic.

    ``labels`` has the columns ``quality`` and ``toxic``.  A document with several labels has
    each property that one of them gives it; without labels it has none.
    """
    known = labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id"))
    marks = known.agg(*[F.max(F.coalesce(F.col(c) == 1, F.lit(False)).cast("int")).alias(n) for c, n in (("quality", "good"), ("toxic", "toxic"))])
    labelled = join_narrow(masks, stored(marks.where("good + toxic > 0"), "labelled"), "id", "left")
    return labelled.groupBy("part", "mask").agg(
        F.count("*").alias("n"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic")]
    )


def survivors(cells: np.ndarray) -> np.ndarray:
    """What passes each set of filters, from ``cells`` with a row for each mask.

    Returns a row for each set, numbered like the masks.  Neighbours in the walk differ by
    one filter, so a step only looks at the masks that fail it.
    """
    size = len(cells)
    failures = np.zeros(size, np.int64)  # of the filters that are switched on, by mask
    running = cells.sum(axis=0)
    passed = np.empty_like(cells)
    passed[0] = running
    chosen = 0
    for step in range(1, size):
        toggled = step & -step
        chosen ^= toggled
        failing = (np.arange(size) & toggled) > 0
        if chosen & toggled:
            running = running - cells[failing & (failures == 0)].sum(axis=0)
            failures[failing] += 1
        else:
            failures[failing] -= 1
            running = running + cells[failing & (failures == 0)].sum(axis=0)
        passed[chosen] = running
    return passed


def audit_orders(cells: np.ndarray, filters: Sequence[str] = FILTERS) -> pd.DataFrame:
    """Every step of every order of the filters, from ``cells`` of ``COUNTED`` by mask."""
    passed = survivors(cells)
    every = len(cells) - 1
    failing = [int(cells[(np.arange(len(cells)) >> k) & 1 == 1, 0].sum()) for k in range(len(filters))]
    steps, total = [], dict.fromkeys(filters, 0)
    for order in permutations(range(len(filters))):
        before = 0
        for step, k in enumerate(order, 1):
            after = before | 1 << k
            removed, good, toxic = (passed[before] - passed[after]).tolist()
            alone = int(passed[every ^ 1 << k, 0] - passed[every, 0])
            name = "".join(filters[j] for j in order)
            steps.append((name, step, int(passed[after, 0]), removed, failing[k] - removed, alone, good, toxic))
            total[filters[k]] += removed
            before = after
    names = ["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
    table = pd.DataFrame(steps, columns=names)
    return table.assign(shapley=[total[order[step - 1]] for order, step in zip(table["filter_order"], table["step"])])


def filter_interactions(counts: DataFrame) -> DataFrame:
    """One row for every part, order of filters and step, from the counts of :func:`count_by_mask`.

    ``removed`` documents go at this step, ``kept`` ones stay after it; ``redundant`` ones fail its
    filter but went earlier; ``unique_fails`` fail no other filter.  ``shapley`` adds up what the step's
    filter removes over all orders.  A part is a few numbers for each mask, however many
    documents it has.  No documents give no rows.
    """
    size = 1 << len(FILTERS)
    cells = counts.groupBy("part").agg(F.collect_list(F.struct("mask", *COUNTED)).alias("cells"))

    def audit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, found in zip(batch["part"], batch["cells"]):
                table = np.zeros((size, len(COUNTED)), np.int64)
                for cell in found:
                    table[cell["mask"]] = [cell[c] for c in COUNTED]
                steps = audit_orders(table)
                steps.insert(0, "part", part)
                yield steps

    return cells.mapInPandas(audit, STEPS)
