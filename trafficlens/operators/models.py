"""Failed-request models and request clustering on MLlib.

Every model follows one recipe: number the paths and fit the scaler on the
training rows, standardise the features, then fit the estimator; scoring
applies that fitted mapping unchanged to any other rows.  One trainer with
presets replaces four near-copies:

* ``error_lr``           logistic regression on [path_index, response_time_ms]
* ``error_lr_hourly``    plus the hour of day, decision threshold 0.3
* ``error_lr_weighted``  with class weights counted before the split
* ``error_gbt``          20 boosted trees, seed 42, on the same two features

Logistic regression has an intercept and no penalty, so it maximises the
(weighted) likelihood.  Fitting is MLlib's distributed L-BFGS: tasks sum
gradients over partitions and only coefficients reach the driver.

Clustering is MLlib's k-means on [path_index, status_code, response_time_ms],
standardised; cluster ids are renumbered by mean latency so that they do not
depend on the random start.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, replace

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens import schema as S
from trafficlens.session import spread_by_rows, spread_for_reuse
from trafficlens.operators.features import (
    PathIndex,
    Standardizer,
    class_weights,
    fit_path_index,
    fit_standardizer,
    labelled_log,
    train_side,
)


@dataclass(frozen=True)
class ModelSpec:
    """What to fit: features, decision threshold, weighting and estimator."""

    features: tuple[str, ...] = ("path_index", S.LATENCY)
    threshold: float = 0.5
    weighted: bool = False
    estimator: str = "lr"
    max_iter: int = 100
    seed: int = 42


PRESETS = {
    "error_lr": ModelSpec(),
    "error_lr_hourly": ModelSpec(features=("path_index", S.LATENCY, "hour"), threshold=0.3),
    "error_lr_weighted": ModelSpec(weighted=True),
    "error_gbt": ModelSpec(estimator="gbt", max_iter=20),
}


def examples(typed: DataFrame, spec: ModelSpec, weights: bool = True) -> DataFrame:
    """Labelled rows with complete raw features and a ``split`` column.

    Rows with a NULL latency (or NULL hour, when hour is a feature) are left
    out first.  For a weighted model the class weights are counted here, on
    all kept rows, before the split (unless ``weights`` is False, for callers
    that add them after caching the rows).
    """
    df = labelled_log(typed)
    df = df.where(F.col(S.LATENCY).isNotNull())
    if "hour" in spec.features:
        df = df.withColumn("hour", F.hour(F.col(S.TIMESTAMP))).where(F.col("hour").isNotNull())
    if spec.weighted and weights:
        df = class_weights(df)
    side = F.when(train_side(S.REQUEST_ID), F.lit("train")).otherwise(F.lit("test"))
    return df.withColumn("split", side)


@dataclass
class FittedModel:
    """Path numbering, scaler and estimator fitted on training rows."""

    spec: ModelSpec
    path_index: PathIndex
    scaler: Standardizer
    model: object

    def features(self, df: DataFrame) -> DataFrame:
        """Add ``path_index`` and the standardised ``features`` array."""
        with_index = self.path_index.transform(df)
        return with_index.withColumn("features", self.scaler.features())

    def save(self, path: str) -> None:
        """Write the fitted model under ``path``, which must not exist yet.

        The estimator goes to ``estimator/``, the path numbering to
        ``paths/`` and the scaler and spec to ``meta/`` as one JSON line.
        """
        spark = self.path_index.table.sparkSession
        self.model.write().save(f"{path}/estimator")
        self.path_index.table.write.parquet(f"{path}/paths")
        meta = {
            "spec": asdict(self.spec),
            "spare": self.path_index.spare,
            "size_bytes": self.path_index.size_bytes,
            "null_count": self.path_index.null_count,
            "columns": list(self.scaler.columns),
            "means": list(self.scaler.means),
            "stds": list(self.scaler.stds),
        }
        spark.createDataFrame([(json.dumps(meta),)], "meta string").write.text(f"{path}/meta")

    @classmethod
    def load(cls, spark, path: str) -> FittedModel:
        """Read a model written by :meth:`save`."""
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        raw = meta["spec"]
        spec = ModelSpec(**{**raw, "features": tuple(raw["features"])})
        loader = LogisticRegressionModel if spec.estimator == "lr" else GBTClassificationModel
        paths = PathIndex(spark.read.parquet(f"{path}/paths"), meta["spare"], meta["size_bytes"], meta["null_count"])
        scaler = Standardizer(tuple(meta["columns"]), tuple(meta["means"]), tuple(meta["stds"]))
        return cls(spec, paths, scaler, loader.load(f"{path}/estimator"))

    def score(self, df: DataFrame, threshold: float | None = None) -> DataFrame:
        """Add ``path_index``, ``features``, ``score`` and ``prediction``."""
        threshold = self.spec.threshold if threshold is None else threshold
        feats = self.features(df).withColumn("_vec", array_to_vector("features"))
        scored = self.model.transform(feats)
        out = scored.withColumn("score", vector_to_array("probability")[1])
        out = out.withColumn("prediction", (F.col("score") > threshold).cast("double"))
        return out.drop("_vec", "probability", "rawPrediction", "_mlpred")


def _estimator(spec: ModelSpec):
    common = dict(featuresCol="_vec", labelCol="label", predictionCol="_mlpred")
    if spec.estimator == "lr":
        lr = LogisticRegression(maxIter=spec.max_iter, regParam=0.0, fitIntercept=True, tol=1e-6, **common)
        if spec.weighted:
            lr = lr.setWeightCol("weight")
        return lr
    if spec.estimator == "gbt":
        gbt = GBTClassifier(maxIter=spec.max_iter, seed=spec.seed, **common)
        if spec.weighted:
            gbt = gbt.setWeightCol("weight")
        return gbt
    raise ValueError(f"unknown estimator {spec.estimator!r}")


def fit(train: DataFrame, spec: ModelSpec) -> FittedModel:
    """Fit numbering, scaler and estimator on ``train`` (labelled rows).

    The class sizes are counted in the scaler's pass; training fails with a
    clear message when either class is missing.
    """
    path_index = fit_path_index(train)
    indexed = path_index.transform(train)
    classes = {"p": F.count_if(F.col("label") == 1.0), "n": F.count_if(F.col("label") != 1.0)}
    scaler = fit_standardizer(indexed, spec.features, classes)
    if not scaler.extra["p"] or not scaler.extra["n"]:
        raise ValueError(
            f"training needs both classes: {scaler.extra['p']} error rows and {scaler.extra['n']} non-error rows"
        )
    vectors = indexed.select(
        array_to_vector(scaler.features()).alias("_vec"),
        "label",
        *(["weight"] if spec.weighted else []),
    )
    if spec.estimator == "gbt":  # trees keep each row as an object, regressions pack rows in blocks
        vectors = spread_by_rows(vectors, scaler.extra["p"] + scaler.extra["n"])
    # MLlib caches its own blocks of training instances for the iterations.
    model = _estimator(spec).fit(vectors)
    return FittedModel(spec, path_index, scaler, model)


@dataclass
class Evaluation:
    """A fitted model with its scored test rows, kept cached until closed."""

    fitted: FittedModel
    scored_test: DataFrame
    cached: tuple[DataFrame, ...] = ()

    def close(self) -> None:
        for df in (self.scored_test, *self.cached):
            df.unpersist()

    def __enter__(self) -> Evaluation:
        return self

    def __exit__(self, *exc) -> None:
        self.close()


def model_rows(typed: DataFrame, with_hour: bool = False) -> DataFrame:
    """The narrow labelled rows every error model reads, with their split.

    Rows with a NULL latency are left out; ``hour`` is added (possibly NULL)
    when a model will need it.  Meant to be cached once and shared.
    """
    spec = ModelSpec(features=("path_index", S.LATENCY))
    data = examples(typed, spec, weights=False)
    cols = [S.PATH, S.STATUS, S.LATENCY, "label", "split"]
    if with_hour:
        data = data.withColumn("hour", F.hour(F.col(S.TIMESTAMP)))
        cols.append("hour")
    return spread_for_reuse(data.select(*cols))


def evaluate_on(rows: DataFrame, spec: ModelSpec) -> Evaluation:
    """Fit ``spec`` on the training side of ``rows`` and score the test side.

    ``rows`` comes from :func:`model_rows`, usually cached by the caller.
    Rows with a NULL hour are left out when hour is a feature; class
    weights are counted on all remaining rows before the split.
    """
    data = rows.where(F.col("hour").isNotNull()) if "hour" in spec.features else rows
    if spec.weighted:
        data = class_weights(data)
    fitted = fit(data.where(F.col("split") == "train"), spec)
    scored = fitted.score(data.where(F.col("split") == "test")).persist()
    return Evaluation(fitted, scored)


def train_and_score(typed: DataFrame, spec: ModelSpec) -> Evaluation:
    """Split, fit on the training rows and score the test rows (cached).

    The narrow labelled rows are cached once, because fitting the
    numbering, the scaler and the estimator and scoring each read them
    again; closing the evaluation releases them.
    """
    rows = model_rows(typed, "hour" in spec.features).persist()
    try:
        ev = evaluate_on(rows, spec)
    except Exception:
        rows.unpersist()
        raise
    ev.cached = (rows,)
    return ev


def with_spec(name: str, **changes) -> ModelSpec:
    """A preset with some fields changed."""
    return replace(PRESETS[name], **changes)


# --- clustering -------------------------------------------------------------

CLUSTER_FEATURES = ("path_index", S.STATUS, S.LATENCY)


@dataclass
class FittedClusters:
    """Path numbering, scaler and k-means model, with the cluster renumbering."""

    path_index: PathIndex
    scaler: Standardizer
    model: object
    renumber: dict

    def assign(self, typed: DataFrame) -> DataFrame:
        """``(request_id, path, status_code, response_time_ms, cluster)`` per kept row."""
        kept = typed.where(F.col(S.STATUS).isNotNull() & F.col(S.LATENCY).isNotNull())
        indexed = self.path_index.transform(kept.select(S.REQUEST_ID, S.PATH, S.STATUS, S.LATENCY))
        scored = self.model.transform(indexed.withColumn("_vec", array_to_vector(self.scaler.features())))
        mapping = F.create_map(*[x for raw, new in self.renumber.items() for x in (F.lit(raw), F.lit(new))])
        return scored.select(
            S.REQUEST_ID, S.PATH, S.STATUS, S.LATENCY, mapping[F.col("_raw")].cast("int").alias("cluster")
        )


def fit_clusters(typed: DataFrame, k: int = 3, seed: int = 42, max_iter: int = 50) -> FittedClusters:
    """Fit k-means on rows with status and latency; paths are numbered on all rows."""
    path_index = fit_path_index(typed)
    kept = typed.where(F.col(S.STATUS).isNotNull() & F.col(S.LATENCY).isNotNull())
    # Spread before the join: counting the partitions of a joined table would run its shuffles.
    indexed = path_index.transform(spread_for_reuse(kept.select(S.REQUEST_ID, S.PATH, S.STATUS, S.LATENCY)))
    scaler = fit_standardizer(indexed, CLUSTER_FEATURES, {"rows": F.count(F.lit(1))})
    vectors = spread_by_rows(
        indexed.withColumn("_vec", array_to_vector(scaler.features())), scaler.extra["rows"]
    ).persist()
    try:
        model = KMeans(
            k=k, seed=seed, maxIter=max_iter, tol=1e-6, featuresCol="_vec", predictionCol="_raw"
        ).fit(vectors)
        means = model.transform(vectors).groupBy("_raw").agg(F.avg(S.LATENCY).alias("m")).collect()
    finally:
        vectors.unpersist()
    order = sorted(means, key=lambda r: (r["m"], r["_raw"]))
    return FittedClusters(path_index, scaler, model, {r["_raw"]: i for i, r in enumerate(order)})


def cluster_requests(typed: DataFrame, k: int = 3, seed: int = 42, max_iter: int = 50) -> DataFrame:
    """Assign each row with status and latency to one of ``k`` clusters.

    Paths are numbered on all rows; features are standardised over the kept
    rows.  Clusters are renumbered 0..k-1 by mean latency ascending.
    Output: ``(request_id, path, status_code, response_time_ms, cluster)``.
    """
    return fit_clusters(typed, k, seed, max_iter).assign(typed)


def cluster_summary(clustered: DataFrame) -> DataFrame:
    """Per cluster: rows, and mean, max and min latency; sorted by cluster."""
    return (
        clustered.groupBy("cluster")
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.try_divide(F.sum(S.LATENCY), F.count(S.LATENCY)).alias("avg_response_time_ms"),
            F.max(S.LATENCY).alias("max_response_time_ms"),
            F.min(S.LATENCY).alias("min_response_time_ms"),
        )
        .orderBy("cluster")
    )


def cluster_samples(clustered: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows by cluster, path, status and latency."""
    cols = ("cluster", S.PATH, S.STATUS, S.LATENCY)
    return (
        clustered.select(S.PATH, S.STATUS, S.LATENCY, "cluster")
        .orderBy(*[F.asc_nulls_first(c) for c in cols])
        .limit(n)
    )
