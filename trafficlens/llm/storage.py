"""Intermediate tables in the shared folder, and joins behind a size check."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from trafficlens.session import join_small, work_dir

# Memory that one row of a few numbers takes in a broadcast hash table.
NARROW_ROW_BYTES = 100

#: Folders written since each open :func:`temporary_tables` block began.
_written: list[list[str]] = []


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that :func:`stored` writes inside the block when it ends.

    Nothing that is read later may depend on them.
    """
    _written.append([])
    try:
        yield
    finally:
        for path in _written.pop():
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    Later steps start from the files, so a lost executor costs only the tasks
    it was running, and the rows are computed once however often they are read.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    for paths in _written[-1:]:
        paths.append(path)
    return spark.read.schema(df.schema).parquet(path)


def join_narrow(big: DataFrame, small: DataFrame, on, how: str) -> DataFrame:
    """Join a stored table of few narrow columns to ``big``.

    ``small`` is counted first and broadcast only when it is small enough;
    beyond that both sides are shuffled and adaptive execution splits hot keys.
    """
    return join_small(big, small, on, how, small.count() * NARROW_ROW_BYTES)
