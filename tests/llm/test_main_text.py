"""Main text extraction: the scan against brute force, and made-up pages."""

from __future__ import annotations

import random
import re

import pytest

from postlens.llm import main_text as mt

WEIGHTS = {"word": 1.5, "link word": 0.1, "tag other": -1.0, "tag p": -0.1}
STORY = "The river rose all night and the mill stood under water by dawn."

# Pages made up for these tests; each holds STORY as its only article text.
PAGES = [
    f"<html><head><title>x y z</title></head><body><nav><a href=/>Home page</a></nav><p>{STORY}</p></body></html>",
    f"<body><div class='top-menu'>a b c d e f g h</div><article><p>{STORY}</article><footer>All rights &copy;</footer>",
    f"<div id=main><!-- note --><p>{STORY}</p><div class='reader-comments'><p>I liked this story a lot</p></div></div>",
    f"<article><p>{STORY}</p><aside>More stories</aside><form>Your mail <input></form></article><script>var a='<p>b</p>'</script>",
    f"<ul><li><a>One</a><li><a>Two</a></ul><div>{STORY.replace(' ', '&nbsp; ')}</div><div class=ad>Buy a boat now",
    f"<article><p class=notice>Please note<p>{STORY}</p></article>",
    f"<html><head><meta charset=utf-8><title>x</title><body><p>{STORY}</p><footer>Some closing words of the owner",
    f"<head><link href=a>{STORY}",
    f"<article><table><tr><td class=ad>Buy a boat<td>{STORY}<tr><td class=ad>Buy two</table></article>",
    f"<article><ul><li class=promo>Buy a boat<ul><li>or two</ul><li>{STORY}</ul></article>",
    f"<article><dl><dt class=share>Tell a friend<dd>{STORY}</dl></article>",
    f"<div style='display:none'>secret words here</div><p>{STORY}</p><div role=navigation><p>next previous top</p></div>",
]


@pytest.mark.parametrize("page", PAGES)
def test_only_the_story_is_left(page):
    assert mt.main_text(page, WEIGHTS) == STORY


def test_blocks_white_space_and_references():
    page = "<article><h1>A  &lt;title&gt;</h1><p>one<br>two\n three<b>four</b></p><p> </p><ul><li>x</li><li>y &amp z</li></ul></article>"
    assert mt.main_text(page, WEIGHTS | {"word": 5.0}) == "A <title>\none two threefour\nx\ny & z"


def test_scan_equals_brute_force():
    draw = random.Random(3)
    for _ in range(300):
        scores = [draw.randint(-5, 5) for _ in range(draw.randint(0, 12))]
        start, end = mt.best_region(scores)
        best = max((sum(scores[a:b]) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=0)
        assert sum(scores[start:end]) == max(best, 0)


@pytest.mark.parametrize("page", [None, "", "<", "<p", "<div class='ad", "<b>" * 3000, "</p>" * 3000, "&#0;&bogus;"])
def test_broken_pages_do_not_fail(page):
    assert isinstance(mt.main_text(page, WEIGHTS), str)


def test_tables(spark, data_dir):
    rows = mt.page_main_text(spark, f"{data_dir}/sf0.001").collect()
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{data_dir}/sf0.001/pages.parquet").collect()}
    assert len(rows) == len(pages)
    for r in rows:
        inside = re.sub("<[^>]*>", " ", re.search("<article>(.*)</article>", pages[r.page_id], re.DOTALL)[1])
        assert r.text.split() == mt.html.unescape(inside).split() and r.n_chars == len(r.text)
    odd = spark.createDataFrame([(1, None, "old", 5), (1, PAGES[0], None, 6)], "page_id long, html string, text string, n int")
    weights = mt.learn_weights(odd)
    assert {(r.page_id, r.text, r.n) for r in mt.extract_main_text(odd, weights).collect()} == {(1, "", 5), (1, STORY, 6)}
    assert mt.extract_main_text(odd.limit(0), mt.learn_weights(odd.limit(0))).count() == 0
