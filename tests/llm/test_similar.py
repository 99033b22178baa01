"""Classes of similar documents against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

import corpus_pipeline
from postlens.llm import common, similar
from postlens.llm.common import components, stored


def directly(docs: list[tuple[int, str | None]], width: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    parent = {i: i for i in sets}

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: (len(s), root(i)) for i, s in sets.items()}


def made_up(draw: random.Random) -> list[tuple[int, str | None]]:
    """Copies with a few words changed, chains of ever later versions, and a
    passage that unrelated texts share."""
    word = lambda: f"W{draw.randint(0, 3000)}"
    texts: list[str | None] = [None, "", " \t\n", "one", "One", "one two", "é É", "x\x1cy z"]
    passage = [word() for _ in range(60)]
    for _ in range(12):
        base = [word() for _ in range(draw.choice([8, 60, 150]))]
        for _ in range(draw.choice([1, 4, 25])):
            copy = list(base)
            for _ in range(draw.randint(0, 3)):
                copy[draw.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
            if draw.random() < 0.3:
                base = copy
        texts.append(" ".join(passage + [word() for _ in range(draw.choice([2, 6, 40]))]))
    draw.shuffle(texts)
    return [(7 * i + 3, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (5, 70)])
def test_classes_equal_all_pairs(spark, width, percent):
    docs = made_up(random.Random(width))
    frame = spark.createDataFrame([(i, t, "n") for i, t in docs], "doc_id long, text string, key string")
    rows = similar.similar_classes(frame, width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == directly(docs, width, percent)
    kept = similar.one_of_each_class(frame.unionByName(frame), width, percent)
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in rows})


def test_different_texts_stay_without_or_with_the_same_id(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(40)) for x in "abcd")  # made-up words
    rows = [(None, a), (None, b), (None, b), (None, c), (7, c), (5, c), (3, d), (3, a + " " + b), (None, None), (None, ""), (4, None), (4, None)]
    kept = similar.one_of_each_class(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = [(None, a), (None, b), (5, c), (3, d), (3, a + " " + b), (None, None), (None, ""), (4, None)]
    assert sorted(map(repr, map(tuple, kept))) == sorted(map(repr, expected))


def test_components_of_a_chain_and_no_rows(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(5, 200)] + [(900, 800), (7, 7)], "x long, y long")
    found = {r.node: r.component for r in components(chain).collect()}
    assert found == {i: 5 for i in range(5, 201)} | {900: 800, 800: 800}
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert similar.similar_classes(empty).count() == 0


@pytest.mark.parametrize(("percent", "frequent"), [(88, 0), (90, 0), (95, 0), (80, 0), (80, 0.4), (80, 0.9)])
def test_linked_sets_share_a_token(percent, frequent):
    draw = np.random.default_rng(percent)
    linked = 0
    rank = lambda found: (found % np.uint64(1000) < np.uint64(1000 * frequent)) * (found % np.uint64(1000) + np.uint64(1)).astype(np.int64)
    for _ in range(3000):
        one = np.unique(draw.integers(0, 2**64, draw.integers(2, 150), dtype=np.uint64))
        kept = one[draw.random(len(one)) > draw.random() / 8]
        two = np.union1d(kept, draw.integers(0, 2**64, draw.integers(0, 4), dtype=np.uint64))
        both, either = len(np.intersect1d(one, two)), len(np.union1d(one, two))
        if both < either and 100 * both >= percent * either:
            linked += 1
            assert len(np.intersect1d(similar.part_tokens(one, percent, rank(one)), similar.part_tokens(two, percent, rank(two))))
    assert linked > 300


@pytest.mark.parametrize("percent", [80, 90])
def test_followers_that_link_share_a_telling_edit(spark, percent):
    draw = random.Random(percent)
    leader = sorted(draw.sample(range(10_000), 60))
    sets = []
    for i in range(300):  # made-up sets around the leader, some of them built on an earlier one
        base = draw.choice(sets)[1] if i > 20 and draw.random() < 0.8 else leader
        kept = [x for x in base if draw.random() > draw.choice([0.0, 0.02, 0.1])]
        sets.append((i, sorted({*kept, *draw.sample(range(10_000), draw.randint(0, 4))})))
    frame = spark.createDataFrame([(i, -1, own, leader) for i, own in sets], "id long, leader long, own array<long>, led array<long>")
    rows = {r.id: r for r in similar.edits_to_leader(frame, percent).collect()}
    link = lambda a, b: 100 * len({*a} & {*b}) >= percent * len({*a} | {*b})
    told = 0
    for i, own in sets:
        assert rows[i].linked == link(own, leader)
        for j, other in sets:
            if i != j and not rows[i].linked and link(own, other):
                told += 1
                assert {*rows[i].edits[: rows[i].probe]} & {*rows[j].edits[: rows[j].held]} or own == other
    assert told > 50


@pytest.mark.parametrize(("percent", "most"), [(80, 24), (90, 11)])
def test_many_versions_of_a_text_are_hardly_compared(spark, percent, most):
    draw = random.Random(percent)
    leader = sorted(draw.sample(range(10**6), 150))
    sets = {}
    for i in range(400):  # made-up sets, each with other shingles of the leader replaced; a few build on another one
        base = draw.choice(list(sets.values())) if i % 20 == 19 else leader
        gone = {*draw.sample(base, draw.randint(1, most if i % 20 != 19 else 3))}
        sets[i] = sorted({*base} - gone | {*draw.sample(range(10**6), len(gone))})
    frame = spark.createDataFrame([(i, -1, own, leader) for i, own in sets.items()], "id long, leader long, own array<long>, led array<long>")
    edits = similar.edits_to_leader(frame, percent).localCheckpoint()
    alone = {r.id for r in edits.filter("not linked").collect()}
    found = {tuple(r) for r in similar.found_by_edits(*similar.telling_edits(edits, percent), percent).collect()}
    link = lambda a, b: 100 * len({*a} & {*b}) >= percent * len({*a} | {*b})
    links = {(i, j) for i in sets for j in sets if i < j and {i, j} & alone and link(sets[i], sets[j])}
    assert len(alone) > 50 and links and links <= found
    assert len(found) < len(links) + 2 * len(sets)


def test_versions_that_leave_out_the_same_words_rarely_meet(spark):
    draw = random.Random(3)
    leader = sorted(draw.sample(range(10**6), 150))
    sets = []
    for _ in range(500):  # made-up sets: from one to five runs of the leader's shingles replaced, as a changed word does
        gone = {leader[k] for at in draw.sample(range(30), draw.randint(1, 5)) for k in range(5 * at, 5 * at + 5)}
        sets.append(sorted({*leader} - gone | {*draw.sample(range(10**6), len(gone))}))
    frame = spark.createDataFrame([(i, -1, own, leader) for i, own in enumerate(sets)], "id long, leader long, own array<long>, led array<long>")
    x, y = similar.telling_edits(similar.edits_to_leader(frame, 80).localCheckpoint(), 80)
    assert x.select("id").distinct().count() > 50
    keys = [c for c in x.columns if c in y.columns and c not in ("id", "needs", "rest")]
    assert x.select("id", *keys).join(y.select(*keys), keys).count() < 10 * len(sets)


def test_stages_tell_stored_rows_apart_without_copying_them(spark, monkeypatch):
    a, b, c = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")  # made-up words
    rows = [(None, a), (None, b), (None, b), (7, c), (5, c), (7, a + " " + b), (None, None), (None, None)]
    docs = stored(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), "docs")
    places = [r[common.ROW] for r in common.numbered_in_files(docs).collect()]
    assert len(docs.inputFiles()) > 1 and len({*places}) == len(rows)

    copied = []
    monkeypatch.setattr(common, "stored", lambda df, name, keep=False: copied.append(name) or stored(df, name, keep))
    items = spark.createDataFrame([(1, b)], "item_id long, text string")
    monkeypatch.setattr(corpus_pipeline, "read_table", lambda *_: items)
    kept = stored(corpus_pipeline.drop_near_duplicates(spark, docs, ""), "kept")
    assert sorted(map(repr, map(tuple, kept.collect()))) == sorted(map(repr, [(None, a), (None, b), (5, c), (7, a + " " + b), (None, None), (None, None)]))
    clean = corpus_pipeline.drop_contaminated(spark, kept, "")
    assert clean.columns == docs.columns
    assert sorted(map(repr, map(tuple, clean.collect()))) == sorted(map(repr, [(None, a), (5, c), (None, None), (None, None)]))
    assert "rows" not in copied


@pytest.mark.parametrize("percent", [70, 80])
def test_texts_with_one_phrase_in_common_are_not_compared_in_full(spark, monkeypatch, percent):
    draw = random.Random(1)
    word = lambda: f"w{draw.randint(0, 10**9)}"
    phrases = [" ".join(word() for _ in range(8)) for _ in range(20)]
    texts = [" ".join([*(word() for _ in range(60)), phrases[i % 20], *(word() for _ in range(60))]) for i in range(200)]  # made-up words
    compared = {}

    def counted(df, name, keep=False):
        out = stored(df, name, keep)
        compared[name] = compared.get(name, 0) + out.count()
        return out

    monkeypatch.setattr(similar, "stored", counted)
    frame = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, texts[0] + " end"])], "doc_id long, text string")
    rows = similar.similar_classes(frame, 5, percent).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: i for i in range(200)} | {200: 0}
    # From 80 % on, a phrase in common gives no token in common: two texts share theirs.
    assert (compared["shared"] > 200) == (percent == 70) and compared["sets"] == 2


def test_stored_tables_leave_no_shuffle_files(spark):
    files = lambda: spark._jsc.sc().env().blockManager().diskBlockManager().getAllFiles().size()
    before = files()
    table = stored(spark.range(1000).repartition(7, "id").distinct(), "ids")
    assert files() <= before
    assert table.count() == 1000


def test_words_hash_alike_wherever_they_stand():
    words = [b"A", b"abcdefgh", b"abcdefghi", "é".encode(), b"x" * 64, b"y" * 65, b"\x1c", b"\xc2\xa0"]
    _, alone = zip(*(similar.word_hashes(w) for w in words))
    starts, together = similar.word_hashes(b" \t" + b"\r\n".join(words).upper() + b"\x0b")
    assert together.tolist() == [h[0] for h in alone] and len(set(together.tolist())) == len(words)
    assert starts[0] == 2 and len(similar.word_hashes(b"")[1]) == 0
