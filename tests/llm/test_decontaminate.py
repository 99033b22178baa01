"""Containment search checked against every pair compared directly."""

from __future__ import annotations

import random
import re

from postlens.llm import decontaminate as dc


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def directly(docs, items, least: float) -> set[tuple[int, int, int]]:
    found = set()
    for item, text in items:
        own = shingles(text)
        for doc, body in docs:
            shared = len(own & shingles(body))
            if own and shared >= least * len(own):
                found.add((doc, item, shared))
    return found


def test_planted_items_are_found_exactly(spark):
    draw = random.Random(5)
    word = lambda: "w" + str(draw.randint(0, 400))  # made-up words
    items = [(k, " ".join(word() for _ in range(draw.choice([3, 5, 9, 40, 130])))) for k in range(40)] + [(90, None), (91, "!!"), (92, "")]
    docs = [(0, None), (1, ""), (2, "..."), (3, items[0][1]), (4, items[0][1].upper().replace(" ", ",  "))]
    for d in range(5, 120):
        body = [word() for _ in range(draw.choice([2, 30, 3000]))]
        planted = items[draw.randrange(40)][1].split()
        for _ in range(draw.randint(0, len(planted) // 20)):
            planted[draw.randrange(len(planted))] = "changed"
        at = draw.randint(0, len(body))
        docs.append((d, " ".join(body[:at] + planted + body[at:])))
    frame = spark.createDataFrame([(d, t, 0) for d, t in docs], "doc_id long, text string, hash int")
    found = dc.contaminated(frame, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.shared) for r in found} == directly(docs, items, 0.8)
    assert len(found) > 60
    assert dc.contaminated(frame.limit(0), frame.selectExpr("doc_id item_id", "text")).count() == 0


def test_tables_against_direct_comparison(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs, items = (spark.read.parquet(f"{folder}/{t}.parquet").collect() for t in ("documents", "benchmark"))
    found = dc.contaminated_documents(spark, folder).collect()
    expected = directly([(r.doc_id, r.text) for r in docs], [(r.item_id, r.text) for r in items], 0.8)
    assert {(r.doc_id, r.item_id, r.shared) for r in found} == expected


def test_rows_without_id_are_checked_too(spark):
    item = "one two three four five six seven"
    rows = [(None, f"so {item} it ends"), (None, "nothing of the kind in here"), (1, item), (1, "another text under this id"), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = dc.without_contaminated(docs, spark.createDataFrame([(9, item)], "item_id long, text string"))
    assert sorted(map(repr, map(tuple, kept.collect()))) == sorted(map(repr, [rows[1], rows[3], rows[4]]))
