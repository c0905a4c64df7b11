"""Model inputs: the hash split, path numbering, feature vectors, scaling, weights.

**Split.** A row's side depends only on its ``request_id``: the first 8 hex
digits of ``md5("42:<request_id>")`` read as an unsigned integer, modulo
10000, below 8000 is training data.  The split is the same under any
partitioning and repeated rows always land on the same side, unlike
``randomSplit``.

**Path numbering.** Paths are numbered by falling frequency, ties by code
point order, from 0.  NULL and any path unseen in fitting get the spare
number, the count of distinct non-NULL paths.  MLlib's ``StringIndexer``
gives the same numbers but keeps every label on the driver; paths embed ids,
so here the numbering stays a distributed table (a global sort with
partition offsets) that joins to the rows, broadcast only when its measured
size allows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens import schema as S
from trafficlens import session
from trafficlens.functions.columns import ERROR_STATUS, is_error
from trafficlens.operators.ordering import global_row_numbers
from trafficlens.session import reliable_checkpoint

SPLIT_SEED = 42
TRAIN_SHARE = 8000  # out of 10000


def train_side(request_id=S.REQUEST_ID, seed: int = SPLIT_SEED, train_share: int = TRAIN_SHARE) -> Column:
    """True when a request belongs to the training split."""
    rid = F.col(request_id) if isinstance(request_id, str) else request_id
    digest = F.md5(F.concat(F.lit(f"{seed}:"), rid.cast("string")))
    bucket = F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(10000))
    return bucket < train_share


def train_test_split(df: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """``(request_id, split)`` with split ``train`` or ``test`` per row."""
    side = F.when(train_side(S.REQUEST_ID, seed), F.lit("train")).otherwise(F.lit("test"))
    return df.select(S.REQUEST_ID, side.alias("split"))


def random_split(df: DataFrame, train_weight: float = 0.8, seed: int = SPLIT_SEED) -> DataFrame:
    """``df`` plus ``split`` from ``randomSplit``, for callers who want it.

    Unlike :func:`train_test_split`, the sides depend on how ``df`` is
    partitioned and ordered, so the same seed can pick different rows after
    a repartition; the hash split is the default everywhere else.
    """
    train, test = df.randomSplit([train_weight, 1.0 - train_weight], seed)
    return train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))


@dataclass
class PathIndex:
    """A fitted path numbering: ``table`` holds (path, count, path_index)."""

    table: DataFrame
    spare: int
    size_bytes: int
    null_count: int

    def transform(self, df: DataFrame, out: str = "path_index") -> DataFrame:
        """Add ``out``: the fitted number of each row's path, else the spare.

        A numbering too large to broadcast is joined in two parts.  The most frequent paths
        are broadcast, so that only rows of rare paths are shuffled and sorted.
        """
        mapping = self.table.select(F.col(S.PATH).alias("_ip"), F.col("path_index").alias("_iv"))
        same_path = F.col(S.PATH) == F.col("_ip")
        if self.size_bytes <= session.BROADCAST_LIMIT_BYTES:
            joined = df.join(F.broadcast(mapping), same_path, "left")
        else:
            frequent = F.col("_iv") < self.spare * session.BROADCAST_LIMIT_BYTES // (2 * self.size_bytes)
            common = F.broadcast(mapping.where(frequent))
            rare = df.join(common, same_path, "left_anti").join(mapping.where(~frequent), same_path, "left")
            joined = df.join(common, same_path, "inner").unionByName(rare)
        return joined.withColumn(out, F.coalesce(F.col("_iv"), F.lit(float(self.spare)))).drop("_ip", "_iv")

    def mapping(self) -> DataFrame:
        """One row per fitted path, NULL included when it occurred."""
        spark = self.table.sparkSession
        rows = self.table.select(S.PATH, "count", "path_index")
        if self.null_count:
            null_row = spark.createDataFrame(
                [(None, self.null_count, float(self.spare))], "path string, count bigint, path_index double"
            )
            rows = rows.unionByName(null_row)
        return rows


def fit_path_index(df: DataFrame) -> PathIndex:
    """Number the paths of ``df`` by falling frequency, ties by code point."""
    counts = reliable_checkpoint(df.groupBy(S.PATH).agg(F.count(F.lit(1)).alias("count")))
    stats = counts.agg(
        F.count(S.PATH).alias("n"),
        F.sum(F.length(S.PATH)).alias("chars"),
        F.sum(F.when(F.col(S.PATH).isNull(), F.col("count"))).alias("nulls"),
    ).first()
    known = counts.where(F.col(S.PATH).isNotNull())
    numbered = global_row_numbers(known, [F.desc("count"), F.asc(S.PATH)], "_rn")
    table = reliable_checkpoint(
        numbered.select(S.PATH, "count", (F.col("_rn") - 1).cast("double").alias("path_index"))
    )
    spare = int(stats["n"])
    return PathIndex(table, spare, spare * 32 + int(stats["chars"] or 0) * 4, int(stats["nulls"] or 0))


@dataclass
class Standardizer:
    """Fitted means and sample deviations; constant features become 0.

    ``extra`` holds any further aggregates computed in the same pass.
    """

    columns: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float | None, ...]
    extra: dict | None = None

    def columns_out(self) -> list[Column]:
        out = []
        for c, m, s in zip(self.columns, self.means, self.stds):
            x = F.col(c).cast("double")
            if s is None or s != s or s == 0.0:
                out.append(F.when(x.isNotNull(), F.lit(0.0)))
            else:
                out.append((x - F.lit(m)) / F.lit(s))
        return out

    def features(self) -> Column:
        """The standardised values as one ``array<double>``."""
        return F.array(*self.columns_out())


def fit_standardizer(df: DataFrame, columns, extra: dict | None = None) -> Standardizer:
    """Means and sample standard deviations of ``columns`` in one pass.

    ``extra`` maps names to further aggregate expressions computed in the
    same pass; their values come back in ``Standardizer.extra``.
    """
    columns = tuple(columns)
    extra = extra or {}
    aggs = [expr.alias(f"x_{name}") for name, expr in extra.items()]
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_samp(x).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    means = tuple(float(row[f"m_{c}"] or 0.0) for c in columns)
    stds = tuple(None if row[f"s_{c}"] is None else float(row[f"s_{c}"]) for c in columns)
    return Standardizer(columns, means, stds, {name: row[f"x_{name}"] for name in extra})


@dataclass
class FeaturePipeline:
    """Path numbering and scaler fitted on one table, applied unchanged to others."""

    path_index: PathIndex
    scaler: Standardizer

    @classmethod
    def fit(cls, df: DataFrame, columns) -> FeaturePipeline:
        path_index = fit_path_index(df)
        return cls(path_index, fit_standardizer(path_index.transform(df), columns))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``path_index`` and the standardised ``features`` array."""
        return self.path_index.transform(df).withColumn("features", self.scaler.features())


def assemble_features(typed: DataFrame, path_index: PathIndex | None = None) -> DataFrame:
    """``(request_id, features, dropped_rows)`` for rows with status and latency.

    ``features`` is ``[path_index, status_code, response_time_ms]`` as
    doubles; the numbering is fitted on all rows of ``typed`` unless given.
    """
    path_index = path_index or fit_path_index(typed)
    complete = F.col(S.STATUS).isNotNull() & F.col(S.LATENCY).isNotNull()
    dropped = typed.agg(F.count_if(~complete).alias("d")).first()["d"]
    kept = path_index.transform(typed.where(complete))
    return kept.select(
        S.REQUEST_ID,
        F.array(
            F.col("path_index"), F.col(S.STATUS).cast("double"), F.col(S.LATENCY).cast("double")
        ).alias("features"),
        F.lit(int(dropped)).cast("bigint").alias("dropped_rows"),
    )


def standardize_features(assembled: DataFrame, width: int = 3) -> DataFrame:
    """Standardise each element of ``features`` over all rows of the table."""
    parts = assembled.select(
        S.REQUEST_ID, *[F.col("features")[i].alias(f"_f{i}") for i in range(width)]
    )
    scaler = fit_standardizer(parts, [f"_f{i}" for i in range(width)])
    return parts.select(S.REQUEST_ID, scaler.features().alias("features"))


def class_weights(labelled: DataFrame, label: str = "label") -> DataFrame:
    """Add ``weight = N / (2 n)``: both label classes carry equal total weight.

    N counts all rows and n the rows of the row's class, over the whole
    table.  Fails with a clear message when a class is empty.
    """
    row = labelled.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(label) == 1.0).alias("pos"),
    ).first()
    total, pos = int(row["n"]), int(row["pos"])
    neg = total - pos
    if pos == 0 or neg == 0:
        raise ValueError(
            f"class weights need both classes: {pos} error rows and {neg} non-error rows"
        )
    w_pos, w_neg = total / (2.0 * pos), total / (2.0 * neg)
    return labelled.withColumn(
        "weight", F.when(F.col(label) == 1.0, F.lit(w_pos)).otherwise(F.lit(w_neg))
    )


def labelled_log(typed: DataFrame, error_status: int = ERROR_STATUS) -> DataFrame:
    """Typed rows plus ``label`` (1.0 for an error status, else 0.0)."""
    return typed.withColumn("label", is_error(S.STATUS, error_status).cast("double"))
