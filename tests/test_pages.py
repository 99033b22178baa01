"""HTML table extraction on made-up pages: spans, entities, markup,
pages without tables and failed fetches."""

from __future__ import annotations

import datetime

from postlens.plans.pages import html_table_extract, language_table_from_pages, page_fetch_report

PAGE = """<html><body><table><tr><th colspan="2">About</th></tr><tr><td>a</td><td>b</td></tr></table>
<table class="wikitable">
<tr><th>Language</th><th>Imperative</th><th>Object-oriented</th></tr>
<tr><td rowspan="2"><a href="/x">Rust</a></td><td>Yes<sup>[3]</sup></td><td>  No&amp;
  maybe </td></tr>
<tr><td colspan="2"><b>Partial</b></td></tr>
<tr><td>C&#43;&#43;</td><td></td><td>Yes</td></tr>
</table></body></html>"""


def _pages(spark):
    t = datetime.datetime(2012, 1, 1)
    return spark.createDataFrame(
        [
            (1, "u1", t, 200, PAGE),
            (2, "u2", t, 200, "<html><p>no table here</p></html>"),
            (3, "u3", t, 503, "<html><table><tr><td>x</td></tr></table></html>"),
        ],
        "page_id long, url string, fetched_at timestamp, http_status int, html string",
    )


def test_cells_with_spans(spark):
    cells = {(r.table_idx, r.row_idx, r.col_idx): (r.is_header, r.value) for r in html_table_extract(_pages(spark)).collect()}
    assert cells[(0, 0, 0)] == (True, "About") and cells[(0, 0, 1)] == (True, "About")
    assert cells[(1, 1, 0)] == (False, "Rust") and cells[(1, 2, 0)] == (False, "Rust")
    assert cells[(1, 1, 1)] == (False, "Yes[3]")
    assert cells[(1, 1, 2)] == (False, "No& maybe")
    assert cells[(1, 2, 1)] == (False, "Partial") and cells[(1, 2, 2)] == (False, "Partial")
    assert cells[(1, 3, 0)] == (False, "C++") and cells[(1, 3, 1)] == (False, "")
    assert len(cells) == 4 + 3 * 4


def test_fetch_report(spark):
    rows = {r.page_id: tuple(r)[1:] for r in page_fetch_report(_pages(spark)).collect()}
    assert rows == {1: (200, 2, 3, True), 2: (200, 0, None, False), 3: (503, 1, None, False)}


def test_language_table_from_pages(spark):
    rows = sorted(tuple(r)[:4] for r in language_table_from_pages(_pages(spark)).collect())
    assert rows == [(0, "Rust", "Yes[3]", "No& maybe"), (1, "Rust", "Partial", "Partial"), (2, "C++", "", "Yes")]
