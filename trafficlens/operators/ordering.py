"""Exact global running totals without a single-partition window.

``Window.orderBy(...)`` with no partition key moves every row into one task.
:func:`running_totals` gets the same numbers with distributed work:

1. sort globally (a range-partitioned shuffle) and tag each row with its
   partition id;
2. checkpoint that result, so the partitioning is fixed once and every later
   read sees the same partition boundaries;
3. compute running sums inside each partition with a window keyed by the
   partition id (each partition is a bounded slice of the range);
4. add each partition's offset: the totals of all earlier partitions, from a
   table with one row per partition, which is small enough to broadcast.

The result carries inclusive running sums in the global order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.session import reliable_checkpoint

PARTITION_COL = "_range_part"


def running_totals(
    df: DataFrame,
    order: Sequence[Column],
    values: dict[str, Column],
) -> DataFrame:
    """Add inclusive running sums of ``values`` in the global ``order``.

    ``order`` must be a total order on the rows (no ties), so the sums are
    exact and deterministic.  ``values`` maps output names to numeric
    expressions summed in that order.
    """
    tagged = df.withColumns({f"_v_{k}": v for k, v in values.items()})
    ranged = reliable_checkpoint(
        tagged.orderBy(*order).withColumn(PARTITION_COL, F.spark_partition_id())
    )
    local = Window.partitionBy(PARTITION_COL).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    within = ranged.withColumns({f"_l_{k}": F.sum(f"_v_{k}").over(local) for k in values})
    totals = ranged.groupBy(PARTITION_COL).agg(*[F.sum(f"_v_{k}").alias(f"_t_{k}") for k in values])
    before = Window.orderBy(PARTITION_COL).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        PARTITION_COL,
        *[F.coalesce(F.sum(f"_t_{k}").over(before), F.lit(0)).alias(f"_o_{k}") for k in values],
    )
    joined = within.join(F.broadcast(offsets), PARTITION_COL)
    return joined.select(
        *df.columns,
        *[(F.col(f"_l_{k}") + F.col(f"_o_{k}")).alias(k) for k in values],
    )


def global_row_numbers(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "row_number",
) -> DataFrame:
    """Number rows 1, 2, ... in a total ``order``."""
    return running_totals(df, order, {name: F.lit(1).cast("bigint")})
