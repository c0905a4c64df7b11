"""A hidden Markov language model: hidden states emit word classes, classes emit words.

The most frequent words are classes of their own; the others share classes by their
last bytes.  A text's probability is that of its classes under the hidden Markov model,
times that of every word within its class.  The first part has a fixed number of
parameters, which Baum-Welch learns from sums over all training texts.  The second needs
the count of every distinct word, and their number grows with the corpus: the task that
reads a text looks frequent words up itself, and rare ones are joined.

Words end at ASCII white space, and A-Z are lower-cased.  A text is its words and an end
mark, the empty word; so an empty or NULL text is the end mark alone.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.llm.storage import join_narrow, stored
from trafficlens.llm.tokens import smaller

#: Words that tasks look up themselves, at most, and how many of them are classes of their own.
FREQUENT_WORDS = 1 << 17
OWN_CLASSES = 1 << 12
#: Classes that the other words share, by a hash of their last bytes.
SHARED_CLASSES = 1 << 14
SUFFIX_BYTES = 3
CLASSES = OWN_CLASSES + SHARED_CLASSES

STATES = 8
ROUNDS = 5
#: Tokens of an average class that every state is taken to have emitted beforehand.
SMOOTHING = 0.02
SEED = 11

END = b""
#: Distinct words that a task counts before it sends them on.
COUNTED_AT_ONCE = 1 << 20
#: Tokens that a task holds to sort texts by length, and that it learns from together.
HELD_TOKENS, LEARNED_AT_ONCE = 1 << 23, 1 << 19
#: Longer texts are learned from in parts of so many tokens.  Scores cover whole texts.
LEARNED_LENGTH = 1 << 16

ENCODED = (
    "key long, training boolean, n_tokens long, n_known long, unigram double, within double, "
    "codes binary, rare array<binary>, times array<int>"
)


def tokens_of(text: bytes | None) -> list[bytes]:
    """The words of a text in UTF-8, and the end mark."""
    return [*(text or b"").lower().split(), END]


def shared_class(word: bytes) -> int:
    """The class of a word that has none of its own."""
    return OWN_CLASSES + zlib.crc32(word[-SUFFIX_BYTES:]) % SHARED_CLASSES


def token_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Stored ``(word, n, class, level)`` of every distinct token; ``level`` rises with ``n``."""

    def counted(found: Counter[bytes]) -> pa.RecordBatch:
        words = pa.array(found.keys(), pa.binary())
        classes = pa.array(map(shared_class, found), pa.int32())
        return pa.RecordBatch.from_arrays([words, classes, pa.array(found.values(), pa.int64())], ["word", "class", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(tokens_of(text.as_py()))
                if len(found) >= COUNTED_AT_ONCE:
                    yield counted(found)
                    found = Counter()
        yield counted(found)

    sent = docs.select(F.col(text_col).cast("binary")).mapInArrow(count, "word binary, class int, n long")
    counts = sent.groupBy("word").agg(F.sum("n").alias("n"), F.first("class").alias("class"))
    return stored(counts.withColumn("level", F.floor(8 * F.log2("n"))), "token-counts")


@dataclass
class Vocabulary:
    """Counts of the training tokens.  All parts but ``rare`` are of bounded size."""

    n_tokens: int
    n_distinct: int
    #: Places of the frequent words in ``counts`` and ``classes``.
    frequent: dict[bytes, int]
    counts: np.ndarray
    classes: np.ndarray
    #: Tokens and distinct words of each class.
    class_tokens: np.ndarray
    class_words: np.ndarray
    #: ``(word, n)`` of all other words.
    rare: DataFrame


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    """Part the tokens of :func:`token_counts` into frequent and rare ones, and sum up their classes.

    Frequent words are taken level by level while there are no more than
    ``FREQUENT_WORDS``, so the distinct words need no global order.
    """
    levels = counts.groupBy("level").agg(F.count("*").alias("words"), F.sum("n").alias("n")).collect()
    taken, least = 0, float("inf")
    for level in sorted(levels, key=lambda r: -r["level"]):
        taken += level["words"]
        if taken >= FREQUENT_WORDS:
            break
        least = level["level"]
    is_frequent = (F.col("level") >= least) | (F.col("word") == F.lit(END))
    top = counts.where(is_frequent).select("word", "n", "class").collect()
    top.sort(key=lambda r: (r["word"] != END, -r["n"], r["word"]))
    seen = np.array([r["n"] for r in top], np.int64)
    classes = np.array([k if k < OWN_CLASSES else r["class"] for k, r in enumerate(top)], np.int64)

    rare = counts.where(~is_frequent)
    sums = rare.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    places = sums["class"].to_numpy(np.int64)
    class_tokens = np.bincount(classes, seen, CLASSES) + np.bincount(places, sums["n"], CLASSES)
    class_words = np.bincount(classes, minlength=CLASSES) + np.bincount(places, sums["words"], CLASSES)
    return Vocabulary(
        n_tokens=sum(r["n"] for r in levels),
        n_distinct=sum(r["words"] for r in levels),
        frequent={bytes(r["word"]): k for k, r in enumerate(top)},
        counts=seen,
        classes=classes,
        class_tokens=class_tokens,
        class_words=class_words,
        rare=rare.select("word", "n"),
    )


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, training: Column, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Stored class codes of every text, with what its frequent words add to the scores and a list of the others.

    ``key`` tells rows apart, ``id`` and ``training`` come from ``docs``.  ``unigram`` is the sum of
    ``log10(count + 1)`` over frequent words, ``within`` the logarithm of all words'
    probabilities within their classes, except for the counts of rare words.
    """
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), *T.StructType.fromDDL(ENCODED)])
    known = vocabulary.counts
    room = np.log10(vocabulary.class_tokens + vocabulary.class_words + 1)
    gain = np.log10(known + 1.0)
    inside = np.where(vocabulary.classes < OWN_CLASSES, 0.0, gain - room[vocabulary.classes])
    # The last entry of each array stands for rare words.
    tables = (vocabulary.frequent, *(np.append(x, 0) for x in (vocabulary.classes, gain, inside)), room)
    shared = docs.sparkSession.sparkContext.broadcast(tables)

    def row(text: bytes | None) -> tuple:
        frequent, classes, gain, inside, room = shared.value
        words = tokens_of(text)
        find = frequent.get
        at = np.array([find(w, -1) for w in words])
        codes, within = classes[at], inside[at].sum()
        missing = np.flatnonzero(at < 0)
        rare = [words[k] for k in missing]
        if rare:
            codes[missing] = [shared_class(w) for w in rare]
            within -= room[codes[missing]].sum()
        times = Counter(rare)
        return len(words), len(words) - len(rare), gain[at].sum(), within, codes.astype("<u2").tobytes(), [*times], [*times.values()]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.binary(), pa.list_(pa.binary()), pa.list_(pa.int32()))
        for batch in smaller(batches):
            columns = zip(*[row(text.as_py()) for text in batch.column(3)])
            made = [pa.array(values, kind) for values, kind in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *made], schema.names)

    rows = docs.select(
        F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("key"), training.alias("training"), F.col(text_col).cast("binary")
    )
    return stored(rows.mapInArrow(encode, schema), "encoded-texts")


@dataclass
class StateModel:
    """Probabilities of a hidden Markov model; ``emits`` has a row for each class."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray


def steps(codes: np.ndarray, lengths: np.ndarray) -> Iterator[np.ndarray]:
    """The codes at the first, second, ... place of all sequences that are long enough.

    ``codes`` holds the sequences in a row; ``lengths`` must fall.
    """
    starts = np.cumsum(lengths) - lengths
    for place, reached in enumerate(np.searchsorted(-lengths, -np.arange(lengths[0]))):
        yield codes[starts[:reached] + place]


def log10_likelihoods(model: StateModel, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Exact log10 probability of each sequence, by the scaled forward recursion."""
    total, states = np.zeros(len(lengths)), model.start
    for seen in steps(codes, lengths):
        states = (states[: len(seen)] @ model.moves if states.ndim > 1 else states) * model.emits[seen]
        scale = states.sum(axis=1)
        states /= scale[:, None]
        total[: len(seen)] += np.log10(scale)
    return total


def expected_counts(model: StateModel, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How often states start, follow each other and emit each class, as expected under ``model``.

    One row for starts, one for each state that is left, one for each class; a column for each state.
    """
    order = list(steps(codes, lengths))
    forward, emitted = [], []
    for seen in order:
        emission = model.emits[seen]
        states = (forward[-1][: len(seen)] @ model.moves if forward else model.start) * emission
        scale = states.sum(axis=1, keepdims=True)
        states /= scale
        emission /= scale
        forward.append(states)
        emitted.append(emission)
    moves = np.zeros_like(model.moves)
    behind = np.ones_like(forward[-1])
    for k in range(len(order) - 1, 0, -1):
        before, reached = forward[k - 1], len(order[k])
        forward[k] *= behind
        ahead = emitted[k] * behind
        moves += before[:reached].T @ ahead
        behind = np.ones_like(before)
        np.matmul(ahead, model.moves.T, out=behind[:reached])
    forward[0] *= behind
    seen, states = np.concatenate(order), np.concatenate(forward)
    emits = [np.bincount(seen, column, len(model.emits)) for column in states.T]
    return np.vstack([forward[0].sum(axis=0), moves * model.moves, np.transpose(emits)])


def by_length(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed code sequences in a row, longest first, with their lengths and former places."""
    lengths = np.array([len(p) // 2 for p in parts])
    order = np.argsort(-lengths, kind="stable")
    return np.frombuffer(b"".join([parts[k] for k in order]), "<u2"), lengths[order], order


def fitted(counts: np.ndarray, usual: np.ndarray) -> StateModel:
    """The model of expected counts; ``usual`` are the classes' shares, which smooth the emissions."""
    size = counts.shape[1]
    start, moves, emits = np.split(counts, [1, 1 + size])
    emits = emits + SMOOTHING * len(usual) * usual[:, None]
    moves = moves + 1
    return StateModel((start[0] + 1) / (start + 1).sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))


def train_states(encoded: DataFrame, vocabulary: Vocabulary, states: int = STATES, rounds: int = ROUNDS) -> StateModel:
    """Baum-Welch over all encoded texts marked ``training``, from a fixed random start.

    Each round reads every training text.  A task adds up the expected counts of what
    it has read, so it sends a bounded table; their sum makes the next model.
    """
    spark = encoded.sparkSession
    usual = (vocabulary.class_tokens + 1) / (vocabulary.class_tokens + 1).sum()
    rng = np.random.default_rng(SEED)
    emits = usual[:, None] * rng.uniform(0.5, 1.5, (CLASSES, states))
    moves = np.full((states, states), 0.5 / states) + 0.5 * np.eye(states)
    model = StateModel(np.full(states, 1 / states), moves, emits / emits.sum(axis=0))
    columns = [f"s{k}" for k in range(states)]
    texts = encoded.where("training").select("codes")

    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(model)

        def learn(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            model = shared.value
            counts = np.zeros((1 + states + CLASSES, states))
            for held in held_rows(batches):
                size = 2 * LEARNED_LENGTH
                parts = [p[a : a + size] for p in held.column("codes").to_pylist() for a in range(0, len(p), size)]
                codes, lengths, _ = by_length(parts)
                ends = np.cumsum(lengths)
                cuts = np.flatnonzero(np.diff(ends // LEARNED_AT_ONCE)) + 1
                for some, block in zip(np.split(lengths, cuts), np.split(codes, ends[cuts - 1])):
                    counts += expected_counts(model, block, some)
            rows = np.flatnonzero(counts.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(rows), *map(pa.array, counts[rows].T.copy())], ["row", *columns])

        sent = texts.mapInArrow(learn, "row long, " + ", ".join(f"{c} double" for c in columns))
        table = sent.groupBy("row").agg(*[F.sum(c).alias(c) for c in columns]).toPandas()
        counts = np.zeros((1 + states + CLASSES, states))
        counts[table["row"].to_numpy(np.int64)] = table[columns].to_numpy()
        model = fitted(counts, usual)
        shared.destroy()
    return model


def held_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows with their ``codes``, gathered until they hold ``HELD_TOKENS``."""
    held: list[pa.RecordBatch] = []
    tokens = 0
    for batch in smaller(batches):
        held.append(batch)
        tokens += batch.column("codes").nbytes // 2
        if tokens >= HELD_TOKENS:
            yield pa.Table.from_batches(held)
            held, tokens = [], 0
    if tokens:
        yield pa.Table.from_batches(held)


def score_documents(encoded: DataFrame, vocabulary: Vocabulary, model: StateModel) -> DataFrame:
    """``(id, training, n_tokens, n_known, train_tokens, base_score, score)`` of every encoded text.

    ``score`` is the log10 probability of the whole text under the model; ``base_score`` is that of
    its tokens one by one, by their smoothed frequencies.  Tokens never seen in
    training count as one further word, in both scores.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    plain = encoded.drop("rare", "times")

    def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in held_rows(batches):
            codes, lengths, order = by_length(held.column("codes").to_pylist())
            scores = np.empty(len(order))
            scores[order] = log10_likelihoods(shared.value, codes, lengths)
            yield from held.drop_columns("codes").append_column("classes", pa.array(scores)).to_batches()

    schema = T.StructType([f for f in plain.schema if f.name != "codes"]).add("classes", "double")
    scored = plain.mapInArrow(forward, schema)

    rare = encoded.select("key", F.explode(F.arrays_zip("rare", "times")).alias("w")).select("key", F.col("w.rare").alias("word"), "w.times")
    found = join_narrow(rare, vocabulary.rare, "word", "inner").groupBy("key")
    sums = stored(
        found.agg(F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("gain"), F.sum("times").alias("known")), "rare-words"
    )
    gain, size = F.coalesce("gain", F.lit(0.0)), vocabulary.n_tokens + vocabulary.n_distinct + 1
    return join_narrow(scored, sums, "key", "left").select(
        "id",
        "training",
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
        (F.col("unigram") + gain - F.col("n_tokens") * F.log10(F.lit(float(size)))).alias("base_score"),
        (F.col("classes") + F.col("within") + gain).alias("score"),
    )


def language_scores(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Train on the rows of ``docs`` for which ``training`` holds, then score every row.

    Returns the columns of :func:`score_documents`, the id under its own name.  Rows with a
    NULL in ``training`` are scored, not learned from.  Repeated rows are learned from, and scored, each
    time.  Without training rows every word is equally unknown; an empty table gives an
    empty result.
    """
    chosen = F.coalesce(training, F.lit(False))
    vocabulary = build_vocabulary(token_counts(docs.where(chosen), text_col))
    encoded = encode_documents(docs, vocabulary, chosen, id_col, text_col)
    return score_documents(encoded, vocabulary, train_states(encoded, vocabulary)).withColumnRenamed("id", id_col)
