"""Exact k-means over integer vectors, with dictionaries of subvectors.

Vectors are cut into pairs of dimensions.  Tasks store their vectors as codes into
the distinct subvectors of each pair, without loss.  A round works out the squared distance of
each distinct subvector to each centroid once; a vector's distance is the sum of those
its codes name.  Sums for the next centroids come from how often each code occurs in a cluster.  All
of it is integer arithmetic, so neither partitioning nor retries change a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.llm.storage import stored

DIMENSIONS = 64
CLUSTERS = 16
ROUNDS = 3
SEED = 1
#: Components are multiplied by this before they are rounded down.
SCALE = 64
#: Larger components count as this, so that squared distances fit in 64 bits.
LARGEST = 1 << 27

#: Vectors that share one set of dictionaries.
VECTORS_AT_ONCE = 1 << 16


def whole_numbers(vector: Column, dimensions: int = DIMENSIONS) -> Column:
    """``vector`` with each component as ``floor(SCALE * x)``; NULL unless all components are finite numbers."""
    usable = (F.size(vector) == dimensions) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    bound = float(LARGEST)
    rounded = F.transform(vector, lambda x: F.floor(F.least(F.greatest(x.cast("double") * SCALE, F.lit(-bound)), F.lit(bound))))
    return F.when(usable, rounded)


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes.

    Equal ids are told apart by their components; rows without an id come last.
    """
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    chosen = vectors.orderBy(rank.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    return np.array([r["vector"] for r in chosen], np.int64)


def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of small batches in tables of about ``VECTORS_AT_ONCE``."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= VECTORS_AT_ONCE:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def encode_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Stored ``(ids, codes, subvectors)`` of ``(id, vector)`` rows, many vectors to a row.

    ``codes`` and ``subvectors`` have an entry for each pair of dimensions: the distinct pairs of
    values, and which of them each vector has.
    """
    ids = T.StructField("ids", T.ArrayType(vectors.schema["id"].dataType))
    schema = T.StructType([ids, *T.StructType.fromDDL("codes array<binary>, subvectors array<binary>")])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in gathered(batches):
            rows = table.num_rows
            values = np.zeros((rows, dimensions + dimensions % 2), "<i4")
            values[:, :dimensions] = table.column("vector").combine_chunks().flatten().to_numpy().reshape(rows, dimensions)
            # Two neighbouring 32-bit numbers are compared as one of 64 bits.
            pairs = [np.unique(column, return_inverse=True) for column in values.view("<i8").T]
            packed = [[code.astype("<u4").tobytes() for _, code in pairs]], [[found.tobytes() for found, _ in pairs]]
            lists = pa.ListArray.from_arrays(pa.array([0, rows], pa.int32()), table.column("id").combine_chunks())
            kind = pa.list_(pa.binary())
            yield pa.RecordBatch.from_arrays([lists, *[pa.array(p, kind) for p in packed]], schema.names)

    return stored(vectors.mapInArrow(pack, schema), "packed-vectors")


def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[np.ndarray], list[np.ndarray]]]:
    """Ids, codes and subvectors of each row of :func:`encode_vectors`."""
    for batch in batches:
        for ids, codes, subvectors in zip(*batch.columns):
            distinct = [np.frombuffer(x, "<i4").reshape(-1, 2).astype(np.int64) for x in subvectors.as_py()]
            yield ids.values, [np.frombuffer(x, "<u4") for x in codes.as_py()], distinct


def nearest(codes: list[np.ndarray], subvectors: list[np.ndarray], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every vector, the first of equal ones, and its squared distance."""
    distances = np.zeros((len(codes[0]), len(centroids)), np.int64)
    for k, (code, distinct) in enumerate(zip(codes, subvectors)):
        partial = ((distinct[:, None] - centroids[:, 2 * k : 2 * k + 2]) ** 2).sum(axis=2)
        distances += partial[code]
    best = distances.argmin(axis=1)
    return best, distances[np.arange(len(best)), best]


def next_centroids(packed: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Means of the vectors nearest to each centroid, rounded down; a centroid without vectors stays."""
    clusters, width = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((clusters, width + 1), np.int64)  # the last column counts vectors
        for _, codes, subvectors in unpacked(batches):
            cluster, _ = nearest(codes, subvectors, centroids)
            totals[:, -1] += np.bincount(cluster, minlength=clusters)
            for k, (code, distinct) in enumerate(zip(codes, subvectors)):
                often = np.bincount(code * clusters + cluster, minlength=len(distinct) * clusters)
                totals[:, 2 * k : 2 * k + 2] += often.reshape(-1, clusters).T @ distinct
        cluster, place = np.indices(totals.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (cluster, place, totals.ravel())], ["cluster", "place", "total"])

    sent = packed.mapInArrow(add_up, "cluster long, place long, total long")
    sums = sent.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    total = {(r["cluster"], r["place"]): int(r["total"]) for r in sums}
    return np.array(
        [
            [total[c, k] // total[c, width] for k in range(width)] if total.get((c, width)) else centroids[c]
            for c in range(clusters)
        ],
        np.int64,
    )


def cluster_vectors(
    rows: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    dimensions: int = DIMENSIONS,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    seed: int = SEED,
) -> DataFrame:
    """``(id, cluster, distance, cluster_inertia, inertia, centroid)`` of every usable vector.

    Vectors with another number of components, or with one that is NULL or not finite, are left
    out.  Components are scaled and rounded down to whole numbers; ``centroid`` lists those of the
    final centroid, ``distance`` is squared, and the inertias add it up over the cluster and
    over all vectors (NULL if a sum exceeds 64 bits).  Repeated rows count, and come back, each time.
    Fewer vectors than ``clusters`` make fewer clusters; none give an empty result.
    """
    spark = rows.sparkSession
    vectors = rows.select(F.col(id_col).alias("id"), whole_numbers(F.col(vector_col), dimensions).alias("vector")).where("vector IS NOT NULL")
    centroids = first_centroids(vectors, clusters, seed)
    centroids = np.pad(centroids.reshape(-1, dimensions), ((0, 0), (0, dimensions % 2)))
    packed = encode_vectors(vectors, dimensions)
    for _ in range(rounds if len(centroids) else 0):
        centroids = next_centroids(packed, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, codes, subvectors in unpacked(batches):
            found = nearest(codes, subvectors, centroids)
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, found)], ["id", "cluster", "distance"])

    schema = T.StructType([vectors.schema["id"], *T.StructType.fromDDL("cluster long, distance long")])
    assigned = stored(packed.mapInArrow(assign, schema), "clustered-vectors")
    sums = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("sum")).collect()
    total = sum(r["sum"] for r in sums)
    described = spark.createDataFrame(
        [(r["cluster"], r["sum"], total, centroids[r["cluster"], :dimensions].tolist()) for r in sums],
        "cluster long, cluster_inertia decimal(38,0), inertia decimal(38,0), centroid array<long>",
    )
    # One row for each cluster, at most.
    return assigned.join(F.broadcast(described), "cluster").select(
        F.col("id").alias(id_col),
        F.col("cluster").cast("int").alias("cluster"),
        "distance",
        *[F.col(c).try_cast("long").alias(c) for c in ("cluster_inertia", "inertia")],
        "centroid",
    )
