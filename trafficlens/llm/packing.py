"""Best-fit packing of token pieces into training sequences under several limits.

A piece is a vector: its tokens, one document, and the square of its tokens as
the cost of attention within it.  A sequence has a capacity in each of the three.
Pieces are placed by falling length; each goes to the open sequence that fits it in
every dimension and leaves the smallest weighted residual, or whose residual
has the largest weighted dot product with it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.llm.storage import join_narrow, stored
from trafficlens.llm.tokens import shared_encoder, smaller

MAX_TOKENS = 1024
END_ID = 2
#: Pieces that one task packs together; more of them leave fewer gaps.
PIECES_TOGETHER = 20_000
#: Working columns: the group that a piece is packed in, and a key that tells pieces apart.
GROUP, PIECE = "_packing_group", "_packing_piece"
#: Weights of tokens, documents and attention cost when sequences are compared.
WEIGHTS = (1.0, 0.01, 0.01)


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int = MAX_TOKENS,
    end_id: int = END_ID,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """Encode whole documents, close each with ``end_id`` and cut the long ones.

    Returns ``(id, piece, start, length, ids_crc32)`` and, on request, ``ids``.
    Only documents of more than ``max_tokens`` tokens are cut; their first piece
    takes what is left over, all others are full.  A NULL text counts as empty
    and gives one piece that holds the end token.
    """
    id_type = docs.schema[id_col].dataType
    fields = [
        T.StructField(id_col, id_type),
        T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType()),
    ]
    if with_ids:
        fields.append(T.StructField("ids", T.ArrayType(T.IntegerType())))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_path)
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in smaller(batches):
            rows, pieces = [], []
            for k, packed in enumerate(encoder.encode(batch.column(1).to_pylist())):
                packed += end
                total = len(packed) // 4
                start, stop, piece = 0, (total - 1) % max_tokens + 1, 0
                while start < total:
                    ids = packed[4 * start : 4 * stop]
                    rows.append(k)
                    pieces.append((piece, start, stop - start, zlib.crc32(ids), ids))
                    start, stop, piece = stop, stop + max_tokens, piece + 1
            numbers = list(zip(*pieces)) or [()] * 5
            columns = [
                batch.column(0).take(pa.array(rows, pa.int64())),
                pa.array(numbers[0], pa.int32()),
                *[pa.array(x, pa.int64()) for x in numbers[1:4]],
            ]
            if with_ids:
                columns.append(pa.array([np.frombuffer(x, dtype="<i4") for x in numbers[4]], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, [f.name for f in fields])

    return docs.select(id_col, text_col).mapInArrow(cut, T.StructType(fields))


def best_fit(lengths: np.ndarray, capacity: np.ndarray, weights: np.ndarray, by: str) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, pieces taken by falling length."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    left = np.empty((len(lengths), 3), np.int64)  # what open sequences have left
    numbers = np.empty(len(lengths), np.int64)
    scale = np.sqrt(weights) / capacity
    least = lengths.min(initial=capacity[0])
    opened = used = 0
    for k in np.argsort(-lengths, kind="stable"):
        size = np.array([lengths[k], 1, lengths[k] ** 2])
        if (size > capacity).any():
            raise ValueError(f"a piece of {lengths[k]} tokens is larger than a sequence")
        fits = np.flatnonzero((left[:used] >= size).all(axis=1))
        if len(fits):
            rest = left[fits]
            if by == "norm":
                at = fits[np.argmin((((rest - size) * scale) ** 2).sum(axis=1))]
            else:
                at = fits[np.argmax((rest * scale) @ (size * scale))]
        else:
            at, left[used], numbers[used] = used, capacity, opened
            used, opened = used + 1, opened + 1
        sequence[k], offset[k] = numbers[at], capacity[0] - left[at, 0]
        left[at] -= size
        if left[at, 0] < least or left[at, 1] == 0:  # nothing fits any more
            used -= 1
            left[at], numbers[at] = left[used], numbers[used]
    return sequence, offset


def pack_pieces(
    pieces: DataFrame,
    max_tokens: int = MAX_TOKENS,
    max_documents: int = MAX_TOKENS,
    max_attention: int = MAX_TOKENS**2,
    weights: tuple[float, float, float] = WEIGHTS,
    by: str = "norm",
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length``.

    Pieces are dealt out in turn to groups of about ``PIECES_TOGETHER`` that are
    packed on their own, so a group never outgrows a task, however many pieces are equal, and
    wastes at most a few partly filled sequences.  Token ids stay where they are while only
    lengths travel.  ``by`` is ``"norm"`` or ``"dot"``.  An empty
    table gives an empty result; a piece over any capacity is an error.
    """
    if by not in ("norm", "dot"):
        raise ValueError(f"by must be 'norm' or 'dot', not {by!r}")
    if "ids" in pieces.columns:
        keyed = stored(pieces.drop("sequence_id", "offset").withColumn(PIECE, F.monotonically_increasing_id()), "token-pieces")
        placed = pack_pieces(keyed.select(PIECE, "length"), max_tokens, max_documents, max_attention, weights, by)
        return join_narrow(keyed, stored(placed.drop("length"), "placed-pieces"), PIECE, "inner").drop(PIECE)
    pieces = stored(pieces.drop("sequence_id", "offset"), "token-pieces")
    groups = max(1, round(pieces.count() / PIECES_TOGETHER))
    capacity, weight = np.array([max_tokens, max_documents, max_attention]), np.array(weights)
    schema = T.StructType(
        [*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    )

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = best_fit(rows["length"].to_numpy(), capacity, weight, by)
        return rows.drop(columns=GROUP).assign(sequence_id=(key[0] << 40) + sequence, offset=offset)

    dealt = pieces.withColumn(GROUP, F.pmod(F.monotonically_increasing_id(), F.lit(groups)))
    return dealt.groupBy(GROUP).applyInPandas(pack, schema)


def packed_sequences(packed: DataFrame) -> DataFrame:
    """Token ids of each sequence, from packed pieces that carry their ``ids``."""
    placed = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(placed, lambda p: p["ids"])).alias("ids"))
