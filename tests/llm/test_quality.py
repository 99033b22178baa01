"""The byte network: its gradient, whole-text scoring and held-out accuracy."""

from __future__ import annotations

import numpy as np

from postlens.llm import quality

# Texts made up for these tests.
GOOD = [f"The {w} walked home and read a quiet book.".encode() for w in ("cat", "dog", "man", "girl")]
BAD = [f"BUY!! {w}!! NOW!! CLICK!! HERE!!".encode() for w in ("GOLD", "PILLS", "CARS", "ART")]


def test_gradient_agrees_with_finite_differences():
    network = quality.ByteNetwork()
    network.w = {k: v.astype(np.float64) for k, v in network.w.items()}
    texts, labels = [GOOD[0] * 20, BAD[0], b""], np.array([1.0, 0.0, 1.0])

    def loss() -> float:
        p = network.score(texts)
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    gradient = network._gradient(texts, labels)
    for name, w in network.w.items():
        at = np.unravel_index(np.abs(gradient[name]).argmax(), w.shape)
        kept, h = w[at], 1e-5
        w[at] = kept + h
        up = loss()
        w[at] = kept - h
        down = loss()
        w[at] = kept
        assert np.isclose((up - down) / (2 * h), gradient[name][at], rtol=2e-2), name


def test_neighbours_in_a_batch_do_not_change_a_score():
    network = quality.ByteNetwork()
    texts = [GOOD[0] * 100, b"", BAD[1] * 7, b"x" * 256, GOOD[2]]
    alone = np.concatenate([network.score([t]) for t in texts])
    assert np.allclose(network.score(texts), alone, atol=1e-5)


def test_the_end_of_a_long_text_counts():
    network = quality.ByteNetwork().fit(GOOD * 5 + BAD * 5, [1] * 20 + [0] * 20, steps=200)
    clean, spoiled = GOOD[1] * 3000, GOOD[1] * 1500 + BAD[2] * 2000
    assert network.score([clean])[0] > 0.7 > network.score([spoiled])[0]


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, None, 0.5), (2, "", 0.5), (None, "a", 0.5), (1, None, 0.5)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, 1, 0), (2, None, 0), (5, 0, 1)], "doc_id long, quality int, toxic int")
    network = quality.fit_quality(docs, labels)
    rows = quality.quality_scores(docs, network).collect()
    assert len(rows) == 4 and len({r.score for r in rows}) == 1 and 0.5 < rows[0].score < 1
    assert quality.quality_scores(docs.limit(0), quality.fit_quality(docs, labels.limit(0))).count() == 0


def test_held_out_documents_are_told_apart(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    scored = quality.document_quality(spark, f"{data_dir}/sf0.01")
    assert scored.count() == spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").count()
    rows = scored.filter("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) >= 0.93
    good, bad = ([r.score for r in rows if r.quality == k] for k in (1, 0))
    assert np.mean([a > b for a in good for b in bad]) >= 0.97
