"""Runs against a search of every period at every place."""

from __future__ import annotations

import random

import numpy as np
import pytest

from postlens.llm.periodic_runs import numbered_words, periodic_runs, text_runs


def every_run(w, min_repeats=4, min_words=6):
    found = {}
    for p in range(1, len(w) // min_repeats + 1):
        i = 0
        while i + p < len(w):
            j = i
            while j + p < len(w) and w[j] == w[j + p]:
                j += 1
            if j + p - i >= max(min_words, min_repeats * p) and j > i:
                found.setdefault((i, j + p - i), p)
            i = j + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("seed", range(20))
def test_runs_equal_a_search_of_every_period(seed):
    draw = random.Random(seed)
    for _ in range(150):
        kinds = draw.choice([1, 2, 3, 5, 30])
        words = [draw.randrange(kinds) for _ in range(draw.randint(0, 60))]
        for _ in range(draw.randint(0, 3) if words else 0):
            at, phrase = draw.randrange(len(words)), [draw.randrange(kinds) for _ in range(draw.randint(1, 6))]
            words[at : at + 30] = [phrase[i % len(phrase)] for i in range(draw.randint(1, 30))]
        assert text_runs(np.array(words, np.int64)) == every_run(words), words
        assert text_runs(np.array(words, np.int64), 5, 9) == every_run(words, 5, 9), words


def test_long_texts_of_one_phrase_take_seconds():
    one, five = np.zeros(300_000, np.int64), np.arange(300_000) % 5
    assert text_runs(one) == [(0, 300_000, 1)]
    assert text_runs(five) == [(0, 300_000, 5)]


def test_texts_of_all_kinds(spark):
    # Texts made up for this test.
    texts = {
        1: "so the end the end the end the end the end of it",
        2: "a\x0ba a\ta  a a a",
        3: "x y x y x y x y",  # no-break spaces belong to words
        4: None,
        5: "",
        6: "  \n ",
        7: "no repeats here",
    }
    rows = [(i, t, "r", 0) for i, t in texts.items()] + [(1, texts[1], "r", 0), (None, texts[1], "r", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words int")
    found = periodic_runs(docs).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    assert [tuple(x) for x in by_id[1].runs] == [(1, 10, 2)] and by_id[1].collapsed == "so the end of it"
    assert by_id[None].collapsed == "so the end of it"
    assert [tuple(x) for x in by_id[2].runs] == [(0, 7, 1)] and by_id[2].collapsed == "a"
    assert by_id[3].runs == [] and by_id[3].n_words == 4
    for i in (4, 5, 6):
        assert (by_id[i].n_words, by_id[i].runs, by_id[i].collapsed) == (0, [], "")
    assert by_id[7].collapsed == texts[7]
    assert periodic_runs(docs.limit(0)).count() == 0


def test_numbers_tell_words_apart():
    words, codes = numbered_words("b a b é B")
    assert codes.tolist() == [0, 1, 0, 2, 3] and words[3] == "é".encode()
