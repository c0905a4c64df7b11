"""Token ids in ORC files: compact, in document order, and readable stripe by stripe.

Ids are stored as integers, which ORC run-length encodes.  Row indexes and Bloom
filters on the document id let a reader skip the stripes and row groups that cannot
hold a document.  Every row carries its place within its shard, so any split can
be read on its own; a shard's place in the whole corpus comes from shard totals.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.llm.storage import join_narrow, stored
from trafficlens.llm.tokens import shared_encoder, smaller

END_ID = 0
#: Bytes of text that one shard holds.
SHARD_BYTES = 32 * 1024 * 1024

ORC_OPTIONS = {
    "orc.stripe.size": str(16 * 1024 * 1024),
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.fpp": "0.01",
}


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = END_ID,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Encode whole texts, close each with ``end_id`` and write them in id order.

    Rows hold ``(id, shard, start, ids)``, ``start`` counting the ids before the
    document in its shard.  A NULL text counts as empty, so it is stored as the end
    token alone.  NULL ids come first.  Rows that repeat an id, or lack one, lie next to each
    other and fill as many shards as they need.
    """
    schema = T.StructType(
        [
            T.StructField(id_col, docs.schema[id_col].dataType),
            T.StructField("shard", T.IntegerType()),
            T.StructField("start", T.LongType()),
            T.StructField("ids", T.ArrayType(T.IntegerType())),
        ]
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, total = shared_encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in smaller(batches):
            packed = [ids + end for ids in encoder.encode(batch.column(1).to_pylist())]
            ends = np.cumsum([0, *(len(ids) // 4 for ids in packed)], dtype=np.int64)
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), "<i4")))
            columns = [batch.column(0), pa.array([shard] * len(packed), pa.int32()), pa.array(total + ends[:-1]), ids]
            yield pa.RecordBatch.from_arrays(columns, schema.names)
            total += int(ends[-1])

    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    shards = max(1, -(-size // shard_bytes))
    order = [id_col, "_row"]
    rows = docs.select(id_col, text_col, F.monotonically_increasing_id().alias("_row"))
    ordered = rows.repartitionByRange(shards, *order).sortWithinPartitions(*order)
    ordered.mapInArrow(encode, schema).write.options(**ORC_OPTIONS, **{"orc.bloom.filter.columns": id_col}).orc(path)


def read_tokens(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """``(id, start, ids)`` with ``start`` counting the ids of all documents before it."""
    rows = spark.read.orc(path)
    totals = rows.groupBy("shard").agg(F.max(F.col("start") + F.size("ids")).alias("tokens"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("shard", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))
    placed = join_narrow(rows, stored(bases, "shard-totals"), "shard", "inner")
    return placed.select(id_col, (F.col("base") + F.col("start")).alias("start"), "ids")


def ids_crc32(ids: Column) -> Column:
    """Unsigned CRC-32 of token ids as little-endian unsigned 32-bit numbers."""

    @F.arrow_udf("long")
    def crc(lists: pa.Array) -> pa.Array:
        flat, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
        data = memoryview(np.ascontiguousarray(flat, "<i4")).cast("B")
        return pa.array([zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(ends, ends[1:])], pa.int64())

    return crc(ids)
