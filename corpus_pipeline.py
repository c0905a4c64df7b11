"""From raw documents to packed training sequences, one stored stage after another.

Each stage takes ``(spark, docs, tables_dir)``.  Its result is written as Parquet
and read again as the next stage's documents, so a stage never repeats the work of an
earlier one.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm import exact_dedup, packing, personal_data, quality_rules, simhash
from trafficlens.llm.queries import trusted_weights
from trafficlens.llm.storage import join_narrow, stored, temporary_tables
from trafficlens.session import work_dir

#: Working columns: a unique key for each row, and all of a document's own columns.
ROW, DOC = "_row_key", "_document"


def wrapped(docs: DataFrame) -> Column:
    """The documents' columns as one, so that no name of theirs meets one that a stage adds."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias(DOC)


def with_row_key(docs: DataFrame, *order: Column | str) -> DataFrame:
    """Stored ``docs`` with unique keys that sort by ``order``, as ids can be missing or repeated."""
    key = F.struct(*order, F.monotonically_increasing_id().alias("row"))
    return stored(docs.withColumn(ROW, key), "keyed-documents")


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules; a NULL text counts as empty and goes."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    judged = quality_rules.with_quality(docs.select("text", wrapped(docs)), trusted_weights(docs, labels))
    return judged.where("kept").select(f"{DOC}.*")


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text: the one with the largest id, and a single row if several share it or lack one."""
    keyed = with_row_key(docs, "doc_id").select(ROW, "text", wrapped(docs))
    return exact_dedup.mark_exact_duplicates(keyed, id_col=ROW, keep="largest").where("kept").select(f"{DOC}.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id, if any has one."""
    keyed = with_row_key(docs, F.col("doc_id").isNull().alias("missing"), "doc_id")
    groups = simhash.near_duplicates(keyed, id_col=ROW)
    dropped = stored(groups.where(F.col(ROW) != F.col("component_id")).select(ROW), "near-copies")
    return join_narrow(keyed, dropped, ROW, "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    masked = docs.withColumn("text", personal_data.masked_text(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the documents and place their pieces, token ids included, in training sequences.

    A NULL text counts as empty.  :func:`trafficlens.llm.packing.packed_sequences` puts the pieces together.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_pieces(packing.token_pieces(docs, tokenizer, with_ids=True))


STAGES = [
    ("quality rules", keep_good_text),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the placed pieces with their token ids.

    All working tables are deleted at the end; only the result stays in the shared folder.
    """
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    folder = work_dir(spark, "corpus")
    with temporary_tables(spark):
        for name, stage in STAGES[:-1]:
            docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
        last = STAGES[-1][1](spark, docs, tables_dir)
        last.write.parquet(folder)
    return spark.read.schema(last.schema).parquet(folder)
