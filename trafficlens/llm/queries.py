"""Each corpus operator applied to whole tables, as narrow result tables.

Every function takes ``(spark, tables_dir)``.  Tokenizer files are looked up in
the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm import (
    bpe,
    exact_dedup,
    filter_audit,
    language_model,
    packing,
    personal_data,
    quality_model,
    quality_rules,
    simhash,
    subvector_clusters,
    substring_dedup,
    token_store,
    web_archive,
)
from trafficlens.session import work_dir

#: Score from which a document counts as good.
GOOD_SCORE = 0.3


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and digests of the personal data in every document."""
    docs = _table(spark, tables_dir, "documents")
    found = docs.select("doc_id", personal_data.personal_data(F.col("text")).alias("spans"))
    plain = F.filter("spans", lambda s: ~s["added"])

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *[count(kind) for kind in personal_data.KINDS],
        F.sha2(joined(plain), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the copy of its text with the largest id."""
    marked = exact_dedup.mark_exact_duplicates(_table(spark, tables_dir, "documents"), keep="largest")
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return marked.select("doc_id", "keep_id", "group_size", "kept", digest.alias("text_sha256"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document before and after repeated passages are removed."""
    cut = substring_dedup.remove_repeated_passages(_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 1024 tokens."""
    pieces = packing.token_pieces(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"))
    return packing.pack_pieces(pieces)


def store_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token files and read back where each document lies."""
    path = work_dir(spark, "tokens")
    token_store.write_tokens(_table(spark, tables_dir, "documents"), path, _tokenizer("byte_bpe_50k.json"))
    rows = token_store.read_tokens(spark, path)
    crc = token_store.ids_crc32(F.col("ids"))
    return rows.select("doc_id", "start", F.size("ids").cast("long").alias("n_tokens"), crc.alias("ids_crc32"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, then find each through the index and read its record."""
    captures = web_archive.write_archives(_table(spark, tables_dir, "pages"), web_archive.archive_folder(spark))
    found = web_archive.find_captures(web_archive.build_index(captures), captures)
    return web_archive.read_captures(found).select(
        F.col("page").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def trusted_weights(docs: DataFrame, labels: DataFrame) -> list[int]:
    """N-gram weights that take documents labelled good and not toxic as trusted."""
    return quality_rules.target_weights(docs, labels.where("quality = 1 and toxic = 0").select("doc_id"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether it passes the quality rules."""
    docs = _table(spark, tables_dir, "documents")
    judged = quality_rules.with_quality(docs, trusted_weights(docs, _table(spark, tables_dir, "labels")))
    return judged.select("doc_id", *quality_rules.STATISTICS, "base_failed", "kept", "target_ratio")


def encode_and_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    docs = _table(spark, tables_dir, "documents")
    digests = bpe.round_trip_digests(F.col("text"), _tokenizer("word_bpe_49k.json"))
    return docs.select("doc_id", digests.alias("d")).select("doc_id", "d.*")


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document from a model that never saw a fifth of the labels."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = _table(spark, tables_dir, "labels").where(~held_out)
    model = quality_model.fit_quality_model(docs, labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_model.quality_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def score_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of every document under a language model that never saw a seventh of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = language_model.language_scores(_table(spark, tables_dir, "documents"), ~held_out)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def audit_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from each source, at every step of every order."""
    masks = filter_audit.failure_masks(_table(spark, tables_dir, "documents"), F.col("source"))
    counts = filter_audit.count_by_mask(masks, _table(spark, tables_dir, "labels"))
    return filter_audit.filter_interactions(counts)


def cluster_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster, distance and digest of the centroid of every embedding."""
    found = subvector_clusters.cluster_vectors(_table(spark, tables_dir, "embeddings"))
    digest = F.sha2(F.array_join("centroid", ","), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")
