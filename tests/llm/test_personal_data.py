"""Identifier search checked against the plain patterns applied directly.

All names, numbers and addresses here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postlens.llm import personal_data as pd

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, digits[::-1])):
        total += d if i % 2 == 0 else (2 * d if 2 * d < 10 else 2 * d - 9)
    return total % 10 == 0


def direct(text: str) -> list[tuple[int, int, int]]:
    out = []
    for k, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                kind == "email"
                or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                or kind == "card" and 13 <= len(digits) <= 19 and luhn(digits)
                or kind == "phone" and 9 <= len(digits) <= 15
            ):
                out.append((k, *m.span()))
    return out


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(["a", "b.c", "@", ".", "-", "+1", "1", "25", "255", "300", " ", "(", ")", "4111111111111111", "é", "０", "\n", "@x.y"]), max_size=25).map("".join))
def test_plain_spans_equal_the_patterns(text):
    assert sorted(pd.plain_spans(text)) == sorted(direct(text))


@pytest.mark.parametrize(
    ("text", "kind", "found"),
    [
        ("write to jo.doe (at) mail (dot) example (dot) com today", "email", "jo.doe (at) mail (dot) example (dot) com"),
        ("ask jo at example dot org, please", "email", "jo at example dot org"),
        ("mail jo[at]example.org", "email", "jo[at]example.org"),
        ("mail jо@exаmple.org now", "email", "jо@exаmple.org"),
        ("call plus one six one four five five five eight zero zero one now", "phone", "plus one six one four five five five eight zero zero one"),
        ("host １０.0.0.7 is up", "ip", "１０.0.0.7"),
        ("card four one one one 1111 1111 1111", "card", "four one one one 1111 1111 1111"),
        ("ask jo at example.com about it", "email", "jo at example.com"),
        ("ask jo&#64;example.com about it", "email", "jo&#64;example.com"),
        ("ask jo@example dot com about it", "email", "jo@example dot com"),
        ("ask jo@example [.] com about it", "email", "jo@example [.] com"),
        ("call plus 49 30 1234567 now", "phone", "plus 49 30 1234567"),
        ("card four 111 1111 1111 1111", "card", "four 111 1111 1111 1111"),
        ("card ſix 011 0000 0000 0004", "card", "ſix 011 0000 0000 0004"),
    ],
)
def test_disguised_identifiers_map_back_to_the_source(text, kind, found):
    spans = pd.find_spans(text)
    assert [(pd.KINDS[s.kind], text[s.start : s.end], s.disguised) for s in spans] == [(kind, found, True)]


PIECES = [
    "one", "Two", "ſix", "fıve", "someone", "plus", "at", "dot", "(at)", "[ dot ]", "{.}", "<@>", "(", "]", "&#64;", "&commat;", "&", "@", ".", ",", "_",
    " ", "  ", "\n", "\xa0", "\u2003", "\u200b", "\xad", "\u2013", "\u043e", "\u0436", "\xb5", "\uff11", "\u0663", "7", "+", "x", "org", "example.com",
]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=25).map("".join))
def test_disguises_are_found_wherever_they_begin(text):
    assert [m.span() for m in pd.disguises(text)] == [m.span() for m in pd.DISGUISE.finditer(text)]


def test_disguises_are_only_tried_where_one_may_begin():
    text = "The stone bridge, often seen at dawn, attracts photographers (one of them me). "
    begins = [text[m.start() :].split()[0] for m in pd.MAY_BEGIN.finditer(text)]
    assert begins == ["at", "(one", "(one"]


def test_foreign_text_is_rewritten_in_one_piece():
    new = pd.Rewritten("Он живёт в доме ７, " * 1000)
    assert "доме" not in new.text and "7" in new.text and len(new.sources) == 1


def test_many_addresses_in_one_text():
    text = "jo.doe at example.com, a@b.cd; " * 50_000
    spans = pd.find_spans(text)
    assert len(spans) == 100_000 and sum(s.disguised for s in spans) == 50_000


def test_long_runs_of_blanks_are_read_once():
    assert pd.find_spans("jo" + " " * 1_000_000 + "(at) example.com")[0].disguised


@pytest.mark.parametrize("text", ["", "You can buy it at amazon.com today.", "Look at example.com, or mail us at example.com.", "Meet me at the dot on the map at noon.", "one two three", "Он живёт в доме 7."])
def test_ordinary_text_has_none(text):
    assert pd.find_spans(text) == []


def test_tables(spark, data_dir):
    texts = ["a@b.cd and 1.2.3.4", None, "", "x at y dot org", "x" * 200_000 + " a@b.cd"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    rows = {r.doc_id: r.spans for r in pd.personal_data(docs).collect()}
    assert [len(rows[i]) for i in range(5)] == [2, 0, 0, 1, 1]
    assert rows[4][0].found == "a@b.cd"
    assert pd.personal_data(docs.limit(0)).count() == 0
    hidden = {r.doc_id: r.text for r in pd.mask_personal_data(docs).collect()}
    assert hidden[0] == "<email> and <ip>" and hidden[1] is None and hidden[3] == "<email>"
    for r in pd.document_personal_data(spark, f"{data_dir}/sf0.001").join(
        spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet"), "doc_id"
    ).collect():
        own = direct(r.text or "")
        listed = ",".join(f"{pd.KINDS[k]}:{a}:{b}" for k, a, b in sorted(own))
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(x[0] == k for x in own) for k in range(4)]
