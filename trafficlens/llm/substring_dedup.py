"""Repeated passages: words under any fixed-length window that also starts elsewhere.

Every window of a document gets a Rabin-Karp hash.  Hashes are dealt into
buckets by their leading bits and counted there.  Only the hashes travel, packed as
numbers: about nine bytes a window.  A task sends each of its distinct hashes
once, so a passage that sits in every document costs one entry a task.  The
positions that a bucket finds repeated go back to the documents they came
from.  A second, independent hash confirms them, and windows that overlap merge into
maximal intervals.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.storage import join_narrow, stored
from trafficlens.session import join_small

WINDOW_WORDS = 35
#: Windows that a task hashes before it sends them on.
CHUNK_WINDOWS = 1_000_000
#: Bytes of text for each bucket of hashes: about half a million windows.
BUCKET_BYTES = 3_000_000

#: An odd number, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15

# A packed chunk has one row for each bucket, and one that says which document holds which windows.
PACKED = ["bucket", "chunk", "hashes", "places", "twice"]
PACKED_SCHEMA = "bucket int, chunk long, hashes binary, places binary, twice binary"
FOUND = ["chunk", "docs", "places"]
FOUND_SCHEMA = "chunk long, docs binary, places binary"
DIRECTORY = -1


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hashes, modulo 2**64, of all windows of ``size`` hashed words."""
    if len(words) < size:
        return np.empty(0, np.uint64)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _powers(BASE, len(words)), out=sums[1:])
    return (sums[size:] - sums[:-size]) * _powers(pow(BASE, -1, 1 << 64), len(words) - size + 1)


def hashed_words(text: str | None, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of every word."""
    from xxhash import xxh3_64_intdigest

    words = (text or "").encode().split()
    return np.fromiter((xxh3_64_intdigest(w, seed) for w in words) if seed else map(xxh3_64_intdigest, words), np.uint64, len(words))


def _binaries(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Rows of binary data that lie one after the other; ``ends`` count elements of ``data``."""
    offsets = np.r_[0, ends * data.itemsize].astype("<i4")
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def _plane_places(sizes: np.ndarray) -> np.ndarray:
    """Where the four bytes of each number go in rows that hold all low bytes first, then the next ones."""
    starts = np.cumsum(sizes) - sizes
    size, first = np.repeat(sizes, sizes), np.repeat(starts, sizes)
    low = 3 * first + np.arange(len(size))
    return low[:, None] + size[:, None] * np.arange(4)


def pack_places(places: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Rows of rising numbers as gaps, low bytes first: the high ones are mostly zero and compress away."""
    gaps = np.diff(places, prepend=0)
    starts = np.cumsum(sizes) - sizes
    gaps[starts] = places[starts]
    packed = np.empty(4 * len(gaps), np.uint8)
    packed[_plane_places(sizes)] = gaps.astype("<u4").view(np.uint8).reshape(-1, 4)
    return packed


def unpack_places(packed: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers that :func:`pack_places` packed in rows of these sizes."""
    gaps = np.ascontiguousarray(packed[_plane_places(sizes)]).view("<u4").ravel().astype(np.int64)
    sums = np.cumsum(gaps)
    starts = np.cumsum(sizes) - sizes
    return sums - np.repeat(sums[starts] - gaps[starts], sizes)


def _pack(keys: list[int], windows: list[np.ndarray], buckets: int) -> Iterator[pa.RecordBatch]:
    """One chunk: its directory, and its distinct hashes by bucket.

    No step loops over buckets, so many of them with a few hashes each cost little more.
    """
    from xxhash import xxh3_64_intdigest

    hashes = np.concatenate(windows)
    docs = np.array(keys, np.int64)
    ends = np.cumsum([len(w) for w in windows])
    chunk = xxh3_64_intdigest(docs.tobytes()) >> 1
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    first = np.r_[True, ordered[1:] != ordered[:-1]]
    repeated = np.zeros(len(hashes), bool)  # within the chunk
    repeated[order] = ~first | np.r_[~first[1:], False]
    directory = [DIRECTORY], [chunk], [docs.tobytes()], [ends.tobytes()], [np.flatnonzero(repeated).astype("<u4").tobytes()]
    kinds = pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()
    yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(directory, kinds)], PACKED)

    sent = np.sort(order[first])
    to = ((hashes[sent] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
    by_bucket = np.argsort(to, kind="stable")
    places, to = sent[by_bucket], to[by_bucket]
    ends = np.r_[np.flatnonzero(np.diff(to)) + 1, len(to)]
    yield pa.RecordBatch.from_arrays(
        [
            pa.array(to[ends - 1]),
            pa.array(np.full(len(ends), chunk, np.int64)),
            _binaries(hashes[places], ends),
            _binaries(pack_places(places, np.diff(ends, prepend=0)), 4 * ends),
            _binaries(repeated[places].astype(np.uint8), ends),
        ],
        PACKED,
    )


def _chunks(batches: Iterator[pa.RecordBatch], size: int, buckets: int, bits: int) -> Iterator[pa.RecordBatch]:
    """Hash the windows of documents given as (key, text) and pack them."""
    keys: list[int] = []
    windows: list[np.ndarray] = []
    held = 0
    for batch in batches:
        for key, text in zip(batch.column(0), batch.column(1)):
            found = window_hashes(hashed_words(text.as_py()), size) << np.uint64(64 - bits)
            if not len(found):
                continue
            keys.append(key.as_py())
            windows.append(found)
            held += len(found)
            if held >= CHUNK_WINDOWS:
                yield from _pack(keys, windows, buckets)
                keys, windows, held = [], [], 0
    if held:
        yield from _pack(keys, windows, buckets)


def _joined(table: pa.Table, column: str, kind: type | str) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(column).to_pylist()), kind)


def _repeated(table: pa.Table) -> pa.Table:
    """Places of the hashes in one bucket that two chunks sent, or one chunk holds twice.

    A chunk's directory passes through, with the places it found repeated itself.
    """
    chunks = table.column("chunk")
    if table.column("bucket")[0].as_py() == DIRECTORY:
        docs = [h + p for h, p in zip(table.column("hashes").to_pylist(), table.column("places").to_pylist())]
        return pa.table([chunks, pa.array(docs, pa.binary()), table.column("twice")], FOUND)
    hashes, twice = _joined(table, "hashes", np.uint64), _joined(table, "twice", np.uint8)
    sizes = np.array([len(x) for x in table.column("twice").to_pylist()])
    order = np.argsort(hashes)
    ordered = hashes[order]
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    counts = np.diff(np.r_[starts, len(ordered)])
    often = np.empty(len(hashes), bool)
    often[order] = np.repeat((counts > 1) | (np.maximum.reduceat(twice[order], starts) > 0), counts)
    places = unpack_places(_joined(table, "places", np.uint8), sizes)[often].astype("<u4")
    found = np.bincount(np.repeat(np.arange(len(sizes)), sizes)[often], minlength=len(sizes))
    rows = np.flatnonzero(found)
    return pa.table([chunks.take(pa.array(rows)), pa.nulls(len(rows), pa.binary()), _binaries(places, np.cumsum(found[rows]))], FOUND)


def _starts(rows: pd.DataFrame) -> pd.DataFrame:
    """Where one chunk's repeated windows start, by document, as rows of neighbouring words."""
    directory = np.frombuffer(rows["docs"].dropna().iloc[0], np.int64)
    docs, ends = np.split(directory, 2)
    places = np.frombuffer(b"".join(rows["places"].dropna()), "<u4")
    if not len(places):
        return pd.DataFrame(columns=["doc", "firsts", "lasts"])
    owner = np.searchsorted(ends, places, side="right")
    starts = places - np.r_[0, ends[:-1]][owner]
    docs, number = np.unique(docs, return_inverse=True)  # a repeated row repeats its document's places
    owner, starts = np.divmod(np.unique((number[owner] << 32) + starts), 1 << 32)
    apart = np.r_[True, (np.diff(owner) != 0) | (np.diff(starts) != 1), True]
    firsts, lasts = starts[apart[:-1]], starts[apart[1:]]
    owner = owner[apart[:-1]]
    rows = np.flatnonzero(np.r_[True, np.diff(owner) != 0])
    lists = [np.split(x.astype(np.int32), rows[1:]) for x in (firsts, lasts)]
    return pd.DataFrame({"doc": docs[owner[rows]], "firsts": lists[0], "lasts": lists[1]})


def window_starts(firsts: np.ndarray, lasts: np.ndarray) -> np.ndarray:
    """All numbers from each of ``firsts`` to its last one."""
    sizes = np.asarray(lasts, np.int64) - firsts + 1
    return np.repeat(firsts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def repeated_windows(docs: DataFrame, key_col: str, text_col: str, window_words: int, bits: int = 64) -> DataFrame:
    """``(doc, firsts, lasts)``: windows whose hash occurs more than once start between each first and last word.

    ``key_col`` is a number that tells documents apart.  Documents without a repeated
    window have no row.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    buckets = max(1, size // BUCKET_BYTES)
    packed = docs.select(key_col, text_col).mapInArrow(lambda batches: _chunks(batches, window_words, buckets, bits), PACKED_SCHEMA)
    # Directories are spread by chunk; a bucket's rows are bounded, as the buckets grow in number with the text.
    dealt = packed.groupBy("bucket", F.when(F.col("bucket") == DIRECTORY, F.col("chunk")).alias("_of"))
    found = dealt.applyInArrow(lambda table: _repeated(table), FOUND_SCHEMA)
    starts = found.groupBy("chunk").applyInPandas(lambda rows: _starts(rows), "doc long, firsts array<int>, lasts array<int>")
    return starts.groupBy("doc").agg(F.first("firsts").alias("firsts"), F.first("lasts").alias("lasts"))


def lone_windows(rows: DataFrame, window_words: int) -> DataFrame | None:
    """``(_key, wrong)``: windows in ``rows(_key, text, _firsts, _lasts)`` that only share a hash with others.

    Counts a second hash of every window listed.  One that occurs once marks a window without a
    twin.  There are hardly ever any, and then nothing is looked up or returned.
    """
    def checks(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for key, text, firsts, lasts in zip(*(column.to_pylist() for column in batch.columns)):
            starts = window_starts(np.array(firsts), np.array(lasts))
            yield key, starts, window_hashes(hashed_words(text, seed=1), window_words)[starts].view(np.int64)

    def counted(found: list[np.ndarray]) -> pa.RecordBatch:
        columns = np.unique(np.concatenate(found), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["check", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [np.empty(0, np.int64)], 0
        for batch in batches:
            for _, _, hashes in checks(batch):
                found.append(hashes)
                held += len(hashes)
                if held >= CHUNK_WINDOWS:
                    yield counted(found)
                    found, held = [np.empty(0, np.int64)], 0
        yield counted(found)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, starts, hashes in checks(batch):
                columns = hashes, np.full(len(starts), key), starts.astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["check", "_key", "start"])

    listed = rows.where("_firsts IS NOT NULL").select("_key", "text", "_firsts", "_lasts")
    counts = listed.mapInArrow(count, "check long, n long").groupBy("check").agg(F.sum("n").alias("n"))
    alone = stored(counts.where("n = 1").select("check"), "lone-windows")
    if alone.isEmpty():
        return None
    places = listed.mapInArrow(place, "check long, _key long, start int")
    return join_narrow(places, alone, "check", "left_semi").groupBy("_key").agg(F.collect_set("start").alias("wrong"))


def kept_words(text: Column, firsts: Column, lasts: Column, wrong: Column, window_words: int) -> Column:
    """Struct of a text's word count, its removed words, and the kept ones joined by spaces.

    Every word under a window that starts between a first and a last word is removed, but for the
    windows that start at ``wrong`` ones.
    """

    @F.pandas_udf("n_words long, n_removed long, kept_text string")
    def cut(texts: pd.Series, firsts: pd.Series, lasts: pd.Series, wrong: pd.Series) -> pd.DataFrame:
        rows = []
        for text, first, last, lone in zip(texts, firsts, lasts, wrong):
            words = (text or "").encode().split()
            kept = words
            if first is not None:
                if lone is not None:
                    first = last = np.setdiff1d(window_starts(first, last), lone)
                edges = np.zeros(len(words) + 1, np.int64)
                edges[first] += 1
                edges[last + window_words] -= 1
                kept = [*compress(words, (np.cumsum(edges[:-1]) == 0).tolist())]
            rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_text"])

    return cut(text, firsts, lasts, wrong)


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window_words: int = WINDOW_WORDS, hash_bits: int = 64
) -> DataFrame:
    """``(id, n_words, n_removed, kept_text)`` for every document.

    Removes each word covered by a window of ``window_words`` words whose sequence
    also starts anywhere else, in the same document or another.  Windows are judged
    on the input, so no copy of a repeated passage stays.  Words end at ASCII white
    space.  A NULL text has no words.  Rows are told apart by id and text together:
    repeated rows repeat each other's passages, and rows without an id are judged alike.
    Fewer ``hash_bits`` make more windows share a hash; the result stays the same.
    """
    key = F.xxhash64(id_col, text_col, F.lit(0))
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"), key.alias("_key"))
    found = stored(repeated_windows(rows, "_key", "text", window_words, hash_bits), "repeated-windows")
    size = found.agg(F.sum(200 + 16 * F.size("firsts"))).first()[0] or 0
    windows = found.select(F.col("doc").alias("_key"), F.col("firsts").alias("_firsts"), F.col("lasts").alias("_lasts"))
    marked = join_small(rows, windows, "_key", "left", size)
    wrong = lone_windows(marked, window_words)
    marked = marked.withColumn("wrong", F.lit(None).cast("array<int>")) if wrong is None else marked.join(wrong, "_key", "left")
    cut = kept_words(F.col("text"), F.col("_firsts"), F.col("_lasts"), F.col("wrong"), window_words)
    return marked.select(F.col("_id").alias(id_col), cut.alias("_cut")).select(id_col, "_cut.*")
