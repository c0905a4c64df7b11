"""Latency windows: in-path rank, per-path top n, and a global moving mean.

Both windows in their plain form are single-task bottlenecks:
``rank() OVER (PARTITION BY path ...)`` sends a hot path to one task, and a
moving mean ordered by time with no partition key sends the whole log to
one task.  The forms here give the same rows with bounded tasks.

**Rank.** Latency is an integer with few distinct values, so rows are first
counted per ``(path, latency)``.  A request's rank is one plus the number of
rows of its path with a strictly greater latency, a running sum over the
much smaller pair table; the ranks then join back to the rows.

**Moving mean.** Rows are range-partitioned on the full order key plus a
unique tie-breaker, so partitions hold similar row counts however bursty
the traffic, even when one timestamp (or one exact copy of a row) holds a
third of the log.  That partitioning is checkpointed once, so every later
read sees the same boundaries.  Each partition is then scanned in order
with vectorised numpy; only its first two rows need values from before it,
the last two latencies of the previous non-empty partitions, which come
from a table with at most two rows per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens import schema as S
from trafficlens.functions.clock import epoch_micros, from_epoch_micros
from trafficlens.session import join_small, reliable_checkpoint

RANK_COLUMNS = (S.PATH, S.LATENCY, "rank")
MOVING_COLUMNS = (S.TIMESTAMP, S.PATH, S.LATENCY, "moving_avg_response_time_ms")
# Rows in the frame of the moving mean: this row and the two before it.
FRAME = 3


def _measured(df: DataFrame, text_col: str) -> tuple[DataFrame, int]:
    """Checkpoint a small derived table and estimate its size in bytes."""
    df = reliable_checkpoint(df)
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(F.length(text_col)).alias("chars")).first()
    return df, int(row["n"]) * 32 + int(row["chars"] or 0) * 4


def rank_table(typed: DataFrame) -> DataFrame:
    """``(path, response_time_ms, rank)`` per distinct pair, with pair counts.

    Ranks leave gaps after ties and put NULL latencies after every non-NULL
    latency of their path.
    """
    pairs = typed.groupBy(S.PATH, S.LATENCY).agg(F.count(F.lit(1)).alias("_n"))
    slower = Window.partitionBy(S.PATH).orderBy(F.desc_nulls_last(S.LATENCY)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return pairs.withColumn("rank", (F.coalesce(F.sum("_n").over(slower), F.lit(0)) + 1).cast("int"))


def _join_ranks(typed: DataFrame, ranks: DataFrame) -> DataFrame:
    ranks, size = _measured(
        ranks.select(F.col(S.PATH).alias("_p"), F.col(S.LATENCY).alias("_l"), "rank"), "_p"
    )
    cond = F.col(S.PATH).eqNullSafe(F.col("_p")) & F.col(S.LATENCY).eqNullSafe(F.col("_l"))
    rows = typed.select(S.PATH, S.LATENCY)
    return join_small(rows, ranks, cond, "inner", size).select(*RANK_COLUMNS)


def latency_rank(typed: DataFrame) -> DataFrame:
    """Rank every request within its path by latency, slowest first."""
    return _join_ranks(typed, rank_table(typed))


def latency_top_n_per_path(typed: DataFrame, n: int = 3) -> DataFrame:
    """Rows whose in-path latency rank is at most ``n``; ties at the cut stay."""
    return _join_ranks(typed, rank_table(typed).where(F.col("rank") <= n))


def _halo(tails: list) -> dict:
    """Per partition, the last ``FRAME - 1`` latencies before it, oldest first."""
    by_part: dict[int, list] = {}
    for r in sorted(tails, key=lambda r: (r["_part"], r["_pos"])):
        by_part.setdefault(r["_part"], []).append(r[S.LATENCY])
    halo, seen = {}, []
    for part in sorted(by_part):
        halo[part] = list(seen)
        seen = (seen + by_part[part])[-(FRAME - 1):]
    return halo


def _frame_means(halo: dict):
    """mapInArrow body: mean of the non-NULL latencies of each 3-row frame.

    Each partition arrives in order; the last two latencies carry from one
    Arrow batch to the next, and the partition starts from its halo.
    Columns other than the mean pass through untouched.
    """

    # Locals only: the function is shipped to Python workers by value.
    lat_name, path_name, frame = S.LATENCY, S.PATH, FRAME
    out_names = ["_us", path_name, lat_name, "moving_avg_response_time_ms"]

    def run(batches):
        import numpy as np
        import pyarrow as pa

        carry_v = carry_ok = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            lat = batch.column(lat_name)
            if carry_v is None:
                before = halo.get(batch.column("_part")[0].as_py(), [])
                pad = frame - 1 - len(before)
                carry_ok = np.array([False] * pad + [v is not None for v in before])
                carry_v = np.array([0.0] * pad + [0.0 if v is None else float(v) for v in before])
            ok = np.concatenate([carry_ok, np.asarray(lat.is_valid())])
            vals = np.concatenate([carry_v, np.asarray(lat.fill_null(0), dtype="float64")])
            total = vals[2:] + vals[1:-1] + vals[:-2]
            present = ok[2:].astype("int64") + ok[1:-1] + ok[:-2]
            mean = total / np.maximum(present, 1)
            carry_ok, carry_v = ok[-(frame - 1):], vals[-(frame - 1):]
            yield pa.RecordBatch.from_arrays(
                [batch.column("_us"), batch.column(path_name), lat, pa.array(mean, mask=present == 0)],
                names=out_names,
            )

    return run


def ordered_log(typed: DataFrame, partitions: int | None = None) -> DataFrame:
    """The log's time, path and latency, stored in range partitions by those three.

    ``_part`` and ``_pos`` give each row's partition and its order.  The number of partitions
    is the session's shuffle partitions (which adaptive execution may coalesce)
    unless ``partitions`` is given.
    """
    micros = epoch_micros(F.col(S.TIMESTAMP)).alias("_us")
    keyed = typed.select(micros, S.PATH, S.LATENCY, F.monotonically_increasing_id().alias("_tie"))
    order = [F.asc_nulls_first("_us"), F.asc_nulls_first(S.PATH), F.asc_nulls_first(S.LATENCY), F.asc("_tie")]
    spread = keyed.repartitionByRange(partitions, *order) if partitions else keyed.repartitionByRange(*order)
    return reliable_checkpoint(
        spread
        .sortWithinPartitions(*order)
        .select(
            "_us",
            S.PATH,
            S.LATENCY,
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_pos"),
        )
    )


def latency_moving_average(typed: DataFrame, partitions: int | None = None) -> DataFrame:
    """Mean latency over each request and the two before it, across all paths.

    Rows are ordered by timestamp, path and latency, ascending with NULLs
    first; the first two frames are shorter and NULL latencies are skipped.
    Rows equal in all three order columns are interchangeable.
    """
    return _moving_means(ordered_log(typed, partitions))


def _moving_means(ranged: DataFrame) -> DataFrame:
    """:func:`latency_moving_average` of a log laid out by :func:`ordered_log`."""
    ends = ranged.groupBy("_part").agg(F.max("_pos").alias("_last"))
    tails = (
        ranged.join(F.broadcast(ends), "_part")
        .where(F.col("_pos") >= F.col("_last") - (FRAME - 2))
        .select("_part", "_pos", S.LATENCY)
        .collect()
    )
    schema = "_us bigint, path string, response_time_ms int, moving_avg_response_time_ms double"
    means = ranged.mapInArrow(_frame_means(_halo(tails)), schema)
    return means.select(from_epoch_micros("_us").alias(S.TIMESTAMP), S.PATH, S.LATENCY, "moving_avg_response_time_ms")


def windows_report(typed: DataFrame) -> DataFrame:
    """Both windows as one long table with a ``section`` column.

    The log is read twice, to find its range bounds and to lay it out by them.  Both
    windows then work on that narrow copy.
    """
    ranged = ordered_log(typed)
    ranks = latency_rank(ranged).select(
        F.lit("path_response_time_rank").alias("section"),
        F.lit(None).cast("timestamp_ntz").alias(S.TIMESTAMP),
        S.PATH,
        S.LATENCY,
        "rank",
        F.lit(None).cast("double").alias("moving_avg_response_time_ms"),
    )
    moving = _moving_means(ranged).select(
        F.lit("moving_average_response_time").alias("section"),
        S.TIMESTAMP,
        S.PATH,
        S.LATENCY,
        F.lit(None).cast("int").alias("rank"),
        "moving_avg_response_time_ms",
    )
    return ranks.unionByName(moving)
