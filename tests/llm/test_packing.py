"""Packing checked against whole-text tokenization and plain best fit."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from postlens.llm import packing

# Texts made up for these tests.
TEXTS = ["", None, "One short text", "It's a b'll c\x1cd é é 42  x <|endoftext|> y", "word " * 5000, "same", "same"]


def test_pieces_hold_the_ids_of_the_whole_text(spark):
    from tokenizers import Tokenizer

    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(TEXTS)], "doc_id long, text string, piece string, ids string")
    rows = packing.token_pieces(docs, packing.default_tokenizer()).orderBy("doc_id", "piece").collect()
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    for i, t in enumerate(TEXTS):
        own = [r for r in rows if r.doc_id == i]
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == tokenizer.encode(t or "", add_special_tokens=False).ids + [0]
        assert [r.start for r in own] == [2048 * k for k in range(len(own))]
        assert all(r.length == len(r.ids) // 4 for r in own)
        assert all(r.length == 2048 for r in own[:-1])


@pytest.mark.parametrize("mix", ["small", "large", "both"])
def test_packing_is_gapless_and_close_to_one_global_best_fit(spark, mix):
    draw = random.Random(mix)
    low, high = {"small": (1, 300), "large": (900, 2048), "both": (1, 2048)}[mix]
    items = [(i % 700, i // 700, draw.randint(low, high), "kept") for i in range(4000)]
    pieces = spark.createDataFrame(items, "doc_id long, piece int, length long, offset string")
    rows = packing.pack_pieces(pieces, group_pieces=1000, fan_in=3).collect()
    assert sorted((r.doc_id, r.piece, r.length) for r in rows) == sorted(x[:3] for x in items)
    bins: dict[int, list] = {}
    for r in rows:
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for inside in bins.values():
        at = 0
        for offset, length in sorted(inside):
            assert offset == at
            at += length
        assert at <= 2048
    best = packing.best_fit(np.array([x[2] for x in items]), 2048)[0].max() + 1
    assert len(bins) <= 1.02 * best


def test_no_rows_and_one_row(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_pieces(packing.token_pieces(empty, packing.default_tokenizer())).count() == 0
    one = spark.createDataFrame([(None, "a b")], "doc_id long, text string")
    row = packing.pack_pieces(packing.token_pieces(one, packing.default_tokenizer()).withColumn("crc", F.crc32("ids"))).first()
    assert row.offset == 0 and row.length == 3 and row.crc == zlib.crc32(row.ids)


def test_ids_stay_out_of_the_packing_tasks(spark, monkeypatch):
    seen, pack = [], packing.pack_pieces
    monkeypatch.setattr(packing, "pack_pieces", lambda pieces, *a: seen.append(pieces.columns) or pack(pieces, *a))
    monkeypatch.setattr(packing, "default_tokenizer", lambda: "")
    items = [(None if i % 2 else i % 5, 0, 0, 1 + i % 7, bytes([i]) * 4 * (1 + i % 7)) for i in range(200)]
    pieces = spark.createDataFrame(items, "doc_id long, piece int, start long, length long, ids binary")
    monkeypatch.setattr(packing, "token_pieces", lambda docs, tokenizer: pieces)
    packed = corpus_pipeline.pack(spark, pieces, "")
    assert seen == [["doc_id", "piece", "length"]] and packed.columns == [*pieces.columns, "sequence_id", "offset"]
    rows = packed.collect()
    assert sorted((bytes(r.ids), r.doc_id, r.length) for r in rows) == sorted((x[4], x[0], x[3]) for x in items)
    at = 0
    for r in sorted(rows, key=lambda r: r.offset):
        assert (r.sequence_id, r.offset) == (rows[0].sequence_id, at)
        at += r.length
