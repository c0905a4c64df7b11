"""Every corpus job over whole tables, over empty ones, and the pipeline stage by stage."""

from __future__ import annotations

import os
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from trafficlens.llm import packing, queries
from trafficlens.session import checkpoint_root

ROW_FOR_ROW = {
    "find_personal_data": ("documents", "doc_id"),
    "exact_duplicates": ("documents", "doc_id"),
    "repeated_passages": ("documents", "doc_id"),
    "store_tokens": ("documents", "doc_id"),
    "near_duplicates": ("documents", "doc_id"),
    "quality_verdicts": ("documents", "doc_id"),
    "encode_and_decode": ("documents", "doc_id"),
    "score_quality": ("documents", "doc_id"),
    "score_language": ("documents", "doc_id"),
    "archive_pages": ("pages", "page_id"),
    "cluster_embeddings": ("embeddings", "vec_id"),
}


@pytest.fixture(scope="module")
def empty_tables(spark, data_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "labels", "pages", "embeddings"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").limit(0).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("name", [*ROW_FOR_ROW, "pack_documents", "audit_filters"])
def test_empty_tables_give_empty_results(spark, empty_tables, name):
    assert getattr(queries, name)(spark, empty_tables).count() == 0


@pytest.mark.parametrize("name", ROW_FOR_ROW)
def test_each_row_has_one_result(spark, small_tables, name):
    table, key = ROW_FOR_ROW[name]
    want = sorted(r[0] for r in spark.read.parquet(f"{small_tables}/{table}.parquet").select(key).collect())
    assert sorted(r[key] for r in getattr(queries, name)(spark, small_tables).select(key).collect()) == want


@pytest.mark.parametrize("name, folds, held", [("score_quality", 5, 0), ("score_language", 7, 2)])
def test_held_out_rows_follow_their_id(spark, small_tables, name, folds, held):
    rows = getattr(queries, name)(spark, small_tables).select("doc_id", "held_out").collect()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % folds == held) for r in rows)


# Made-up documents: prose, copies of it, one with an address, and columns named like those the stages add.
PROSE = " ".join(f"word{k % 83} and{k % 47}" for k in range(60))


@pytest.fixture
def docs(spark):
    rows = [(1, PROSE), (2, PROSE), (2, PROSE), (3, PROSE + " write to jane@mail.example"), (4, "short"), (5, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    return table.withColumns({"Kept": F.lit("own"), "_words": F.lit("own"), "n_chars": F.length("text").cast("long")})


def test_stages_keep_the_columns_of_documents(spark, scratch, docs):
    labels = spark.createDataFrame([(i, 1, 0) for i in (1, 2, 3)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    want = {
        corpus_pipeline.keep_good_text: [1, 2, 2, 3],
        corpus_pipeline.drop_copies: [2, 3, 4, 5],
        corpus_pipeline.mask_personal_data: [1, 2, 2, 3, 4, 5],
    }
    for stage, kept in want.items():
        for table in (docs, docs.limit(0)):
            result = stage(spark, table, scratch)
            assert result.schema.simpleString() == docs.schema.simpleString()
            rows = result.collect()
            assert all(r["Kept"] == r["_words"] == "own" for r in rows)
            assert sorted(r["doc_id"] for r in rows) == (kept if table is docs else [])


def test_masked_documents_hold_no_address(spark, small_tables, docs):
    masked = {r["doc_id"]: r["text"] for r in corpus_pipeline.mask_personal_data(spark, docs, small_tables).collect()}
    assert masked[3].endswith("write to <email>") and masked[5] is None


def test_pipeline_delivers_sequences_and_cleans_up(spark, small_tables):
    before = set(os.listdir(checkpoint_root(spark).removeprefix("file:")))
    pieces = corpus_pipeline.run(spark, small_tables)
    assert len(set(os.listdir(checkpoint_root(spark).removeprefix("file:"))) - before) == 1
    sequences = packing.packed_sequences(pieces).collect()
    assert sequences and max(len(r["ids"]) for r in sequences) <= 1024
    assert sum(len(r["ids"]) for r in sequences) == pieces.agg(F.sum("length")).first()[0]
