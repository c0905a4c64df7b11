"""Partitioned Parquet storage of typed logs.

The dataset has one directory per value of the key column (status code by
default), one more for NULL, and replaces any earlier dataset at the same
location.  Reading back uses the known schema, so the key keeps its type
(``01`` would otherwise be re-typed) and its original column position, and
a filter on the key reads only the matching directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens import schema as S


def write_partitioned(df: DataFrame, path: str, key: str = S.STATUS) -> None:
    """Write ``df`` as Parquet with one directory per value of ``key``.

    Static overwrite replaces every earlier partition, whatever the session's
    overwrite mode.  The ``rebalance`` hint shuffles rows by key and lets
    adaptive execution split a hot key into several files, so each directory
    gets files of a sensible size instead of one file per task.
    """
    (
        df.hint("rebalance", key)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(key)
        .parquet(path)
    )


def scan_parquet(spark: SparkSession, path: str, schema: T.StructType = S.TYPED_WEB_LOG) -> DataFrame:
    """Read a partitioned dataset whole, with ``schema``'s types and order."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def scan_partition(
    spark: SparkSession,
    path: str,
    value=200,
    schema: T.StructType = S.TYPED_WEB_LOG,
    key: str = S.STATUS,
) -> DataFrame:
    """Rows whose ``key`` equals ``value``, reading only that directory.

    ``value=None`` selects the NULL partition.  The filter is on the
    partition column, so the plan shows it under ``PartitionFilters``.
    """
    df = scan_parquet(spark, path, schema)
    cond = F.col(key).isNull() if value is None else F.col(key) == F.lit(value)
    return df.where(cond)
