"""A quality classifier: random-indexing word vectors and a small neural network.

Every word piece has a fixed sparse random index vector.  A piece's vector is the
sum of the index vectors of its neighbours over the whole corpus, so pieces used alike
get similar vectors, without a vocabulary on the driver: pieces are hashed into a
fixed number of rows.  A document is the mean of its pieces' vectors, their
spread, and how alike neighbours are.  A two-layer network trained on labelled documents
scores it; a temperature fitted on documents left out of training calibrates the score.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.storage import join_narrow, stored

ROWS = 1 << 14
DIMENSIONS = 32
#: Places that are set in an index vector.
SET_PLACES = 2
HIDDEN = 24
#: At most this many labelled documents are trained on, chosen by a hash of their id.
MAX_TRAINING_ROWS = 20_000
EPOCHS = 60
SEED = 7
#: Pieces of one text that are looked at together.
BLOCK = 1 << 18

PIECE = re.compile(r"[^\W_]+|[^\w\s]|_")


def _codes(text: str | None) -> np.ndarray:
    from xxhash import xxh3_64_intdigest

    pieces = PIECE.findall(text or "")
    return np.fromiter(map(xxh3_64_intdigest, pieces), np.uint64, len(pieces)).astype(np.int64) & (ROWS - 1)


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Fixed random vectors, as the places that are set and their signs."""
    rng = np.random.default_rng(SEED)
    return rng.integers(DIMENSIONS, size=(ROWS, SET_PLACES)), rng.choice([-1.0, 1.0], (ROWS, SET_PLACES))


def add_neighbours(sums: np.ndarray, codes: np.ndarray, index: tuple[np.ndarray, np.ndarray]) -> None:
    """Add to each piece's row the index vectors of the pieces before and behind it."""
    places, signs = index
    left, right = codes[:-1], codes[1:]
    both = (left >= 0) & (right >= 0)
    left, right = left[both], right[both]
    for word, other in ((left, right), (right, left)):
        for k in range(SET_PLACES):
            at = word * DIMENSIONS + places[other, k]
            sums += np.bincount(at, signs[other, k], sums.size).reshape(sums.shape)


def word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Unit context vectors of all hashed pieces, from every text of the corpus.

    Tasks add up what they have read before anything is sent, so each of them
    sends ``ROWS`` rows at most, and the driver receives that many.
    """
    columns = [f"v{k}" for k in range(DIMENSIONS)]
    gap = np.array([-1])  # a text's last piece is no neighbour of the next text's first one

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, sums = index_vectors(), np.zeros((ROWS, DIMENSIONS))
        codes: list[np.ndarray] = [gap]
        held = 0
        for batch in batches:
            for text in batch.column(0):
                codes += _codes(text.as_py()), gap
                held += len(codes[-2])
                if held >= BLOCK:
                    add_neighbours(sums, np.concatenate(codes), index)
                    codes, held = [gap], 0
        add_neighbours(sums, np.concatenate(codes), index)
        seen = np.flatnonzero(sums.any(axis=1))
        counts = sums[seen].astype(np.int64).T
        yield pa.RecordBatch.from_arrays([pa.array(seen), *map(pa.array, np.ascontiguousarray(counts))], ["row", *columns])

    schema = "row long, " + ", ".join(f"{c} long" for c in columns)
    summed = docs.select(text_col).mapInArrow(add_up, schema).groupBy("row").agg(*[F.sum(c).alias(c) for c in columns])
    vectors = np.zeros((ROWS, DIMENSIONS), np.float32)
    table = summed.toPandas()
    vectors[table["row"].to_numpy(np.int64)] = table[columns].to_numpy(np.float32)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def pooled(text: str | None, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of a text's word vectors, likeness of neighbours, and length."""
    codes = _codes(text)
    if not len(codes):
        return np.zeros(2 * DIMENSIONS + 2, np.float32)
    total, squares, alike = np.zeros(DIMENSIONS), np.zeros(DIMENSIONS), 0.0
    for at in range(0, len(codes), BLOCK):
        block = vectors[codes[at : at + BLOCK + 1]]
        own = block[:BLOCK]
        total += own.sum(axis=0)
        squares += np.einsum("ij,ij->j", own, own)
        alike += float(np.einsum("ij,ij->", block[:-1], block[1:]))
    n = len(codes)
    return np.r_[total / n, np.sqrt(squares / n), alike / n, np.log1p(n) / 10].astype(np.float32)


@dataclass
class QualityModel:
    """Word vectors and a trained network, small enough to travel with a task."""

    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float

    def logits(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((features - self.mean) / self.scale @ w1 + b1) @ w2 + b2

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def _loss(logits: np.ndarray, labels: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, logits) - labels * logits))


def train_network(vectors: np.ndarray, features: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Fit the network by Adam; every fifth row is kept for the temperature.

    With labels of one class only, every score is that class's smoothed frequency.
    """
    rng = np.random.default_rng(SEED)
    order = rng.permutation(len(labels))
    features, labels = features[order].astype(np.float64), labels[order].astype(np.float64)
    held = np.arange(len(labels)) % 5 == 4
    x, y = features[~held], labels[~held]
    mean = x.mean(axis=0) if len(x) else np.zeros(features.shape[1])
    scale = x.std(axis=0) + 1e-6 if len(x) else np.ones(features.shape[1])
    prior = (labels.sum() + 1) / (len(labels) + 2)
    layers = [
        rng.normal(0, 1 / np.sqrt(features.shape[1]), (features.shape[1], HIDDEN)),
        np.zeros(HIDDEN),
        np.zeros(HIDDEN),
        np.array(np.log(prior / (1 - prior))),
    ]
    model = QualityModel(vectors, mean, scale, tuple(layers), 1.0)
    if 0 < y.sum() < len(y):
        _adam(layers, (x - mean) / scale, y, rng)
        model.layers = tuple(layers)
        if held.any():
            logits = model.logits(features[held])
            temperatures = np.geomspace(0.25, 8, 60)
            model.temperature = float(min(temperatures, key=lambda t: _loss(logits / t, labels[held])))
    return model


def _adam(layers: list[np.ndarray], x: np.ndarray, y: np.ndarray, rng: np.random.Generator) -> None:
    first, second = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(y))
        for at in range(0, len(y), 256):
            rows = order[at : at + 256]
            w1, b1, w2, b2 = layers
            hidden = np.tanh(x[rows] @ w1 + b1)
            error = (_sigmoid(hidden @ w2 + b2) - y[rows]) / len(rows)
            back = np.outer(error, w2) * (1 - hidden**2)
            gradients = [x[rows].T @ back + 1e-4 * w1, back.sum(axis=0), hidden.T @ error + 1e-4 * w2, error.sum()]
            step += 1
            for k, g in enumerate(gradients):
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g**2
                rate = 0.01 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                layers[k] = layers[k] - rate * first[k] / (np.sqrt(second[k]) + 1e-8)


def _features(text: Column, vectors_of: Callable[[], np.ndarray]) -> Column:
    @F.pandas_udf("array<float>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([pooled(t, vectors_of()) for t in texts], dtype=object)

    return features(text)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
) -> QualityModel:
    """Train on ``labels(id, label)``, at most ``max_rows`` of them.

    Word vectors cover every text.  Rows with a NULL id or label are left out.
    """
    vectors = word_vectors(docs, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)
    usable = labels.select(id_col, F.col(label_col).alias("_label")).dropna()
    chosen = stored(usable.orderBy(F.xxhash64(id_col), id_col).limit(max_rows), "training-labels")
    rows = join_narrow(docs.select(id_col, F.col(text_col).alias("_text")), chosen, id_col, "inner")
    table = rows.select(id_col, "_label", _features(F.col("_text"), lambda: shared.value).alias("x")).toPandas()
    table = table.sort_values(id_col, kind="stable")  # so that training does not depend on how tasks finish
    features = np.stack(table["x"]) if len(table) else np.zeros((0, 2 * DIMENSIONS + 2))
    return train_network(vectors, features, table["_label"].to_numpy())


def quality_score(docs: DataFrame, model: QualityModel, text_col: str = "text") -> Column:
    """Calibrated probability that each whole text is labelled 1; NULL counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        model = shared.value
        rows = [pooled(t, model.vectors) for t in texts]
        return pd.Series(model.probabilities(np.stack(rows)) if rows else np.empty(0))

    return score(F.col(text_col))
