"""The recursions against sums over all state paths, and scores by hand."""

from __future__ import annotations

from collections import Counter
from itertools import product
from math import log10

import numpy as np
from pyspark.sql import functions as F

from postlens.llm import language_model as lm


def test_recursions_equal_the_sum_over_all_paths():
    model = lm.first_model(np.array([0.5, 0.2, 0.2, 0.1]), states=3)
    texts = [np.array(t, np.int16) for t in ([0, 1, 3, 2], [2], [1, 1, 0])]
    logs, expected = lm.likelihood(model, texts), lm.expected_counts(model, texts)
    start, move, emit = (np.zeros_like(x) for x in model)
    for text, log in zip(texts, logs, strict=True):
        paths = {}
        for path in product(range(3), repeat=len(text)):
            p = model.start[path[0]] * np.prod([model.move[a, b] for a, b in zip(path, path[1:])])
            paths[path] = p * np.prod([model.emit[s, x] for s, x in zip(path, text, strict=True)])
        total = sum(paths.values())
        assert np.isclose(log, log10(total))
        for path, p in paths.items():
            start[path[0]] += p / total
            for a, b in zip(path, path[1:]):
                move[a, b] += p / total
            for s, x in zip(path, text, strict=True):
                emit[s, x] += p / total
    for got, want in zip(expected, (start, move, emit), strict=True):
        assert np.allclose(got, want)


def test_scores_by_hand(spark, monkeypatch):
    monkeypatch.setattr(lm, "HEAD_WORDS", 4)
    monkeypatch.setattr(lm, "SYMBOLS", 2)
    texts = ["a b A c", "a d é", None, "", "x\ta\n zz zz", "b b c"]  # made up
    docs = spark.createDataFrame([(i, t, i != 4, 1) for i, t in enumerate(texts)], "doc_id long, text string, t boolean, n int")
    rows = {r.doc_id: r for r in lm.score_texts(docs, F.col("t")).collect()}
    tokens = {i: [*(t or "").lower().split(), None] for i, t in enumerate(texts)}
    counts = Counter(w for i, ws in tokens.items() if i != 4 for w in ws)
    n, v = sum(counts.values()), len(counts)
    for i, words in tokens.items():
        r = rows[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), n)
        assert np.isclose(r.base_score, sum(log10((counts[w] + 1) / (n + v + 1)) for w in words))
        assert r.score < 0
    nothing = lm.score_texts(docs, F.lit(False)).collect()
    assert len(nothing) == len(texts) and all(r.n_known == 0 and np.isfinite(r.score) for r in nothing)
    assert lm.score_texts(docs.limit(0), F.col("t")).count() == 0


def test_training_goes_on_until_the_likelihood_stops_rising(spark):
    draw = np.random.default_rng(5)
    texts = [np.array([(i + k) // 10 % 2 * 3 + draw.integers(3) for k in range(40)], np.int16) for i in range(60)]  # made up: ten words of one kind, then of the other
    frequency = np.bincount(np.concatenate(texts), minlength=6).astype(float)
    codes = spark.createDataFrame([(t.tobytes(),) for t in texts], "codes binary").coalesce(2)
    model = lm._trained(codes, lm.first_model(frequency / frequency.sum(), states=2), frequency)
    level = lm.likelihood(model, texts).sum() / 2400
    assert level > log10(1 / 6) + 0.1  # what tells the kinds apart is found
    again, before = lm._improved(codes, model, frequency)
    assert np.isclose(before, level) and lm.likelihood(again, texts).sum() / 2400 - level < lm.GAIN


def test_held_out_texts_are_likelier_than_by_word_counts_alone(spark, data_dir):
    rows = lm.document_likelihoods(spark, f"{data_dir}/sf0.01").filter("held_out").collect()
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_recursions_stop_where_a_text_ends():
    texts = [np.arange(n, dtype=np.int16) % 7 for n in (9, 1, 4, 4, 2)]
    model = lm.first_model(np.full(7, 1 / 7), 3)
    ((part, codes, lengths),) = lm._padded(texts)
    logs, kept, *_ = lm._forward(model, codes, lengths, keep=True)
    assert sum(a.size for a in kept) == 3 * 20
    assert np.allclose(logs, [lm.likelihood(model, [texts[i]])[0] for i in part])
    each = [lm.expected_counts(model, [t]) for t in texts]
    for found, parts in zip(lm.expected_counts(model, texts), zip(*each), strict=True):
        assert np.allclose(found, sum(parts))
