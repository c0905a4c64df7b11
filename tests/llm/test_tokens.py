"""Token ids, packing, token files and web archives: equal to the library, or exact round trips."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from trafficlens.llm import bpe, packing, token_store, web_archive
from trafficlens.llm.tokens import WORD, ByteEncoder, TextEncoder, shared_encoder

TOKENIZERS = {name: os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json") for name in ("byte_bpe_50k", "word_bpe_49k")}
BYTES, WORDS = TOKENIZERS.values()


def _texts(count: int) -> list[str]:
    """Made-up texts full of the places where splitting into words could go wrong."""
    rng = random.Random(6)
    parts = ["a", "The", "don't", "'s", "  ", "\n\n", "\t", " ", "\xa0", "　", "\x1c", "é", "é", "́", "漢字", "😀", "12", "!?", "<|endoftext|>"]
    return ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(count)]


@pytest.mark.parametrize("path", TOKENIZERS.values(), ids=TOKENIZERS)
def test_ids_equal_the_library(path):
    encoder, texts = TextEncoder(path), _texts(3000)
    want = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    for own in (encoder, shared_encoder(path)):
        assert [np.frombuffer(x, "<u4").tolist() for x in own.encode(texts)] == want
    assert isinstance(shared_encoder(path), ByteEncoder) == (path == BYTES)


def test_a_million_spaces():
    text = "word" + " " * 1_000_001 + "end"
    ids = np.frombuffer(next(shared_encoder(BYTES).encode([text])), "<u4").tolist()
    assert ids == TextEncoder(BYTES).tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("path", TOKENIZERS.values(), ids=TOKENIZERS)
@pytest.mark.parametrize("alphabet", ["ab", "theringan", "don't'sve!", "漢字a", "😀é1", "éİΣ"])
def test_long_unsplit_text_is_joined_exactly(path, alphabet):
    rng, tokenizer = random.Random(7), TextEncoder(path).tokenizer
    for length in (0, 1, 50, 333, 2000):
        text = "".join(rng.choices(alphabet, k=length))
        assert bpe.encode_unsplit(tokenizer, text, 40) == tokenizer.encode(text, add_special_tokens=False).ids


def test_words_of_cut_texts_are_joined_exactly():
    rng = random.Random(8)
    for _ in range(3000):
        text = "".join(rng.choices(["a", "bc", " ", "  ", "\n", "\u3000", "x" * 9, "é"], k=rng.randint(0, 40)))
        for size in (1, 3, 7):
            parts = [WORD.findall(part) for part in bpe.leaves(text, size)]
            assert bpe.join_leaves(parts) == WORD.findall(text)


def test_ordinary_documents_are_encoded_as_trees(spark, small_tables, monkeypatch):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet").select("doc_id", "text")
    rows = docs.select("doc_id", "text", bpe.round_trip_digests(F.col("text"), WORDS).alias("d")).select("doc_id", "text", "d.*").collect()
    library = TextEncoder(WORDS).tokenizer
    for row in rows:
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False))]
        assert [row["n_tokens"], row["ids_sha256"], row["decoded_sha256"]] == [len(ids), *digests]
    joins = []
    monkeypatch.setattr(bpe, "join_words", lambda left, right, join=bpe.join_words: joins.append(1) or join(left, right))
    list(bpe.TreeEncoder(WORDS).encode([r["text"] for r in rows]))
    assert len(joins) > len(rows) / 2


def test_encode_and_decode_columns(spark):
    texts = ["Hello there", None, "", "ab" * 9000]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = docs.select(bpe.encode_text(F.col("text"), BYTES).alias("ids")).select("ids", bpe.decode_ids(F.col("ids"), BYTES))
    assert [r[1] for r in rows.collect()] == [t or "" for t in texts]


@pytest.fixture(scope="module")
def docs(spark):
    texts = [*_texts(60), None, "", "word " * 900, "word " * 900]
    return spark.createDataFrame([*enumerate(texts), (None, "no id"), (3, "id again")], "doc_id long, text string")


@pytest.mark.parametrize("by", ["norm", "dot"])
def test_packing_keeps_every_limit(docs, by):
    pieces = packing.token_pieces(docs, BYTES, max_tokens=100, with_ids=True)
    packed = packing.pack_pieces(pieces, 100, max_documents=4, max_attention=6000 + 100**2 // 2, by=by) if by == "dot" else None
    if packed is None:
        packed = packing.pack_pieces(pieces, 100, by=by, max_attention=100**2)
    else:
        pytest.raises(Exception, lambda: packing.pack_pieces(pieces, 50).collect())
    rows = packed.collect()
    assert {r["length"] for r in rows if r["piece"]} == {100}
    by_sequence = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        by_sequence.setdefault(r["sequence_id"], []).append(r)
    for own in by_sequence.values():
        ends = np.cumsum([r["length"] for r in own])
        assert [r["offset"] for r in own] == [0, *ends[:-1]] and ends[-1] <= 100
        assert by == "norm" or len(own) <= 4 and sum(r["length"] ** 2 for r in own) <= 11000
    whole = {r["sequence_id"]: r["ids"] for r in packing.packed_sequences(packed).collect()}
    assert whole == {s: [i for r in own for i in r["ids"]] for s, own in by_sequence.items()}


def test_packing_wastes_little(spark):
    rng = random.Random(8)
    pieces = spark.createDataFrame([(i, rng.randint(1, 400)) for i in range(3000)], "doc_id long, length long")
    packed = packing.pack_pieces(pieces.withColumn("_group", F.lit("kept")))
    assert packed.where("_group = 'kept'").count() == 3000
    total, used = packed.agg(F.sum("length"), F.count_distinct("sequence_id")).first()
    assert used <= 1.01 * total / 1024 + 1


def test_token_files_read_back(spark, docs, scratch):
    path = os.path.join(scratch, "tokens")
    token_store.write_tokens(docs, path, BYTES, shard_bytes=500)
    rows = token_store.read_tokens(spark, path).withColumn("crc", token_store.ids_crc32(F.col("ids"))).collect()
    encoder = TextEncoder(BYTES).tokenizer
    want = Counter((r[0], *encoder.encode(r[1] or "", add_special_tokens=False).ids, 0) for r in docs.collect())
    assert Counter((r["doc_id"], *r["ids"]) for r in rows) == want
    at = 0
    for r in sorted(rows, key=lambda r: r["start"]):
        assert r["start"] == at
        at += len(r["ids"])
    ordered = [r["doc_id"] for r in sorted(rows, key=lambda r: r["start"])]
    assert ordered == sorted(ordered, key=lambda i: -1 if i is None else i)
    assert token_store.read_tokens(spark, path).where("doc_id = 5").count() == 1


def test_archives_and_index(spark):
    # Made-up pages: equal payloads, missing fields, malformed URLs, one URL captured twice.
    pages = [
        (1, "http://b.example/x", "<p>same"), (2, "http://a.b.example:80/?q=1", "<p>same"), (3, "http://[::1", "é\r\n\r\nWARC/1.1\r\n"),
        (4, None, None), (5, "", ""), (None, "http://c.example", "<p>same"), (6, "http://b.example/x", "line\nbreak\ttab"),
    ]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    captures = web_archive.write_archives(table, web_archive.archive_folder(spark))
    index = web_archive.build_index(captures, block_captures=2)
    assert index.count() >= 4
    rows = web_archive.read_captures(web_archive.find_captures(index, captures)).collect()
    got = {(r["page"], r["payload"], r["record_type"], r["refers_to"]) for r in rows}
    assert len(rows) == len(pages) and got == {
        ("1", None, "revisit", "2"), ("2", "<p>same", "response", None), ("3", pages[2][2], "response", None),
        ("4", None, "revisit", "5"), ("5", "", "response", None), (None, None, "revisit", "2"), ("6", pages[6][2], "response", None),
    }
    one = spark.createDataFrame([(web_archive.url_key("http://b.example/x", "6"),), ("nowhere",)], "key string")
    assert [r["page"] for r in web_archive.read_captures(web_archive.find_captures(index, one)).collect()] == ["6"]


def test_captures_that_share_a_key_are_all_found(spark):
    # Made-up pages: repeated rows, and one URL without page ids that fills many blocks.
    pages = [(1, "http://a.example/", "one")] * 3 + [(None, "http://b.example/", f"v{k}") for k in range(9)]
    pages += [(2, "http://b.example/", "two"), (3, "http://c.example/", "three")] * 2
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    captures = web_archive.write_archives(table, web_archive.archive_folder(spark), least_bytes=100)
    index = web_archive.build_index(captures, block_captures=2)
    rows = web_archive.read_captures(web_archive.find_captures(index, captures)).collect()
    assert Counter((r["page"], r["payload"]) for r in rows) == Counter((i and str(i), html) for i, _, html in pages)
    one = spark.createDataFrame([(web_archive.url_key("http://b.example/", None),)], "key string")
    assert web_archive.find_captures(index, one).count() == 9


def test_control_characters_do_not_hide_a_capture(spark):
    # Made-up pages: line breaks and tabs in a malformed URL and in page ids.
    pages = [
        ("1", "http://[x\ny", "a"), ("2", "http://[x\ty\r", "b"),
        ("3\n4", "http://a.example/", "c"), ("3", "http://a.example/\x01", "d"),
    ]
    table = spark.createDataFrame(pages, "page_id string, url string, html string")
    captures = web_archive.write_archives(table, web_archive.archive_folder(spark))
    found = web_archive.find_captures(web_archive.build_index(captures), captures)
    assert {(r["page"], r["payload"]) for r in web_archive.read_captures(found).collect()} == {(i, html) for i, _, html in pages}


def test_equal_pieces_are_packed_in_several_groups(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_TOGETHER", 1000)
    pieces = spark.range(6000).select(F.lit(1).alias("doc_id"), F.lit(100).cast("long").alias("length"))
    sizes = Counter(r["sequence_id"] >> 40 for r in packing.pack_pieces(pieces).collect())
    assert len(sizes) == 6 and max(sizes.values()) < 1100


def test_rows_without_an_id_fill_several_shards(spark, scratch):
    docs = spark.range(4000).select(F.lit(None).cast("long").alias("doc_id"), F.lit("some words " * 20).alias("text"))
    token_store.write_tokens(docs, f"{scratch}/ids", BYTES, shard_bytes=100_000)
    sizes = [r["count"] for r in spark.read.orc(f"{scratch}/ids").groupBy("shard").count().collect()]
    assert len(sizes) > 5 and max(sizes) < 1000
    starts = sorted(r["start"] for r in token_store.read_tokens(spark, f"{scratch}/ids").collect())
    assert len(set(np.diff(starts))) == 1
