"""Session-level helpers: shared work folders and size-checked broadcasts.

Operators never change session settings.  The only exception is
:func:`checkpoint_root`, which sets a checkpoint folder when the session has
none *and* runs in local mode, where a machine-local folder is the shared
folder.  On a cluster the caller must name a shared folder in
``spark.checkpoint.dir``; jobs that need one fail with a clear message.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest estimated size of a table that joins may broadcast.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
# Rows that one task of an iterative fit holds, where the fit keeps each row as an object.
ROWS_AT_ONCE = 500_000


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="trafficlens-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "this job needs a shared folder: set spark.checkpoint.dir (or call "
        "SparkContext.setCheckpointDir) to a path every executor can reach"
    )


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where later steps depend on a fixed partitioning of ``df`` (global
    numbering after a range-partitioned sort) or reuse it many times.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_compressed(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder as compressed Parquet and read it back.

    For wide tables of which later steps read a few columns, or which are large.
    """
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread_for_reuse(df: DataFrame) -> DataFrame:
    """Spread a table that iterative jobs will read many times over every core.

    A small input read from one file block sits in one or two partitions,
    so each pass of an iterative fit would use one or two cores.  When
    ``df`` has fewer partitions than the session has cores it is
    redistributed once before it is cached; larger inputs already have more
    partitions than cores and are left untouched.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def spread_by_rows(df: DataFrame, rows: int) -> DataFrame:
    """Bound what one task of an iterative fit reads, however large the table.

    ``rows`` is the measured size of ``df``.  Partitions are sized by the bytes of files and
    shuffles, in which a row takes a small part of what it takes as an object in a fit.
    """
    if rows > ROWS_AT_ONCE * df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(-(-rows // ROWS_AT_ONCE))
    return df


def join_small(big: DataFrame, small: DataFrame, on, how: str, small_bytes: int) -> DataFrame:
    """Join ``small`` to ``big``, broadcasting it only when its measured size fits.

    ``small_bytes`` is the caller's estimate of the small side's size, from an
    aggregate it has already run.  Above the limit the join is left to the
    planner, a sort-merge join whose skewed partitions adaptive execution
    splits.
    """
    if small_bytes <= BROADCAST_LIMIT_BYTES:
        small = F.broadcast(small)
    return big.join(small, on=on, how=how)
