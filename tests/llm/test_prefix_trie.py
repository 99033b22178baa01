"""The prefix tree against one built turn by turn in memory."""

from __future__ import annotations

import hashlib
import random

import pytest

from postlens.llm.prefix_trie import conversation_trie, digest_of_ids


def plain_trie(rows, also=()):
    """(conv_id, depth) -> parent_conv_id, n_convs, n_children, n_leaves, saved_chars, digest of ends."""
    talks = {c: [] for c in also}
    for c, turn, role, text in rows:
        if c is not None:
            talks.setdefault(c, []).append(((turn is not None, turn or 0), role or "", text or ""))
    talks = {c: tuple(t[1:] for t in sorted(ts)) for c, ts in talks.items()}
    members = {}
    for c, ts in talks.items():
        for d in range(len(ts) + 1):
            members.setdefault(ts[:d], []).append(c)
    children = {p: 0 for p in members}
    for p in members:
        if p:
            children[p[:-1]] += 1
    leaves, saved = dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for p, who in members.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += not children[p]
            saved[p[:d]] += (len(who) - 1) * len(p[-1][1]) if p else 0
    out = {}
    for p, who in members.items():
        ends = ",".join(str(c) for c in sorted(who) if talks[c] == p)
        parent = min(members[p[:-1]]) if p else None
        out[min(who), len(p)] = (parent, len(who), children[p], leaves[p], saved[p], hashlib.sha256(ends.encode()).hexdigest() if ends else None)
    return out


def built(turns, conv_ids=None):
    nodes, ends = conversation_trie(turns, conv_ids)
    rows = nodes.join(digest_of_ids(ends), "name", "left").collect()
    found = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_chars, r.ids_sha256) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_trie_equals_one_built_in_memory(spark, seed):
    # Chat turns made up for this test: few different ones, so many prefixes meet.
    draw = random.Random(seed)
    rows = []
    for c in range(60):
        for turn in range(draw.choice([1, 2, 3, 7, 8, 19])):
            rows.append((c, turn, draw.choice(["user", None, ""]), draw.choice(["hi", "hi", "yes é"])))
    rows += rows[:5] + [(70, None, "user", "b"), (70, None, "user", "a"), (71, 0, None, None), (None, 0, "user", "lost")]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    also = spark.createDataFrame([(80,), (81,), (3,), (None,)], "conv_id long")
    assert built(turns, also) == plain_trie(rows, [80, 81, 3])


def test_copies_and_one_long_conversation(spark):
    # Made-up turns: 300 equal conversations, and one of 700 turns.
    rows = [(c, t, "user", "same") for c in range(300) for t in range(3)] + [(900, t, "user", f"t{t % 7}") for t in range(700)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(5)
    # Several tasks number the turns of the long one.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert built(turns) == plain_trie(rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string, place int")
    assert built(turns) == {}
    assert built(turns, spark.createDataFrame([(4,), (2,)], "conv_id long")) == plain_trie([], [2, 4])
