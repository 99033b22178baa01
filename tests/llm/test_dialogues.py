"""Perspective rotation on small made-up dialogues."""

from __future__ import annotations

from postlens.llm.dialogues import rotate_perspectives

TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "ann", "Hi é!"), (1, 2, "bob", "Hello."), (1, 2, "bob", "Hello."), (1, 3, "ann", None),
    (2, None, "eve", "late"), (2, 5, None, "who"), (3, 0, "system", "alone"), (None, 0, "ann", "lost"),
]


def test_each_speaker_is_the_assistant_once(spark):
    turns = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn long, role string, text string, part string")
    rows = {(r.conv_id, r.perspective, r.part): r for r in rotate_perspectives(turns, 4).collect()}
    assert set(rows) == {(1, "ann", 0), (1, "bob", 0), (2, "eve", None), (2, "eve", 1), (2, "unknown", None), (2, "unknown", 1), (None, "ann", 0)}
    ann, bob = rows[1, "ann", 0], rows[1, "bob", 0]
    assert ann.text == "<|system|>\nBe kind.<|end|>\n<|assistant|>\nHi é!<|end|>\n<|user:bob|>\nHello.<|end|>\n<|assistant|>\n<|end|>\n"
    assert [ann.text[m.start : m.end] for m in ann.mask] == ["Hi é!<|end|>", "<|end|>"]
    assert [bob.text[m.start : m.end] for m in bob.mask] == ["Hello.<|end|>"] and "<|user:ann|>\nHi é!" in bob.text
    assert rotate_perspectives(turns.limit(0)).count() == 0


def test_a_long_dialogue_comes_in_parts(spark):
    turns = spark.range(1000).selectExpr("1 conv_id", "id turn", "if(id % 2 = 0, 'a', 'b') role", "string(id) text")
    rows = rotate_perspectives(turns, 100).orderBy("part").collect()
    assert len(rows) == 20 and sum(len(r.mask) for r in rows) == 1000
    assert "".join(r.text for r in rows if r.perspective == "a").count("<|assistant|>") == 500
