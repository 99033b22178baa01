"""Extract the main text of web pages as a maximum-scoring run of tokens.

A page becomes a sequence of words and tags. Words score above zero and tags
below, by weights learned from labelled pages: those whose own markup names
their content with ``article`` or ``main``. One linear scan finds the
contiguous region with the highest sum. Elements that are never article text
(menus, headers, footers, asides, forms, scripts, and elements whose class,
id or role says advert, notice, comment and so on) count as a single tag and
are left out of the region's text.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.sources.tables import read_table
from postlens.workers import ship_by_value

# Pages, drawn by hash of page_id, from which the weights are learned.
LABELLED_PAGES = 2000

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|iframe|textarea|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:"[^"]*"|'[^']*'|[^>"'])*+)>"""
    r"|<[a-z/!?][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
NAMING = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

CONTENT = frozenset(("article", "main"))
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike"
    " strong sub sup td th time tt u var wbr".split()
)
NEVER_TEXT = frozenset(
    "aside audio button canvas dialog footer form head header menu nav object select svg video".split()
)
NEVER_TEXT_NAMES = frozenset(
    "ad ads adsense advert advertisement advertising advertorial alert alerts aside banner breadcrumb breadcrumbs"
    " comment comments consent cookie cookies copyright disclaimer disqus footer gdpr header login masthead menu modal"
    " nav navbar navigation newsletter notice notices notification overlay pager pagination popup promo promotion"
    " recommended related replies reply share sharing sidebar signup social sponsor sponsored subscribe widget".split()
)

# What may stand in a head; anything else ends it.
HEAD_ONLY = frozenset("base basefont bgsound link meta noframes".split())

# End tags that pages may leave out: a tag of the first kind ends open elements
# of the second, unless one of the third was opened after them.
OMITTED_ENDS = {
    name: (ends.split(), within.split())
    for names, ends, within in (
        (
            "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form"
            " h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre search section summary table ul",
            "p", "table caption td th button object",
        ),
        ("li", "li p", "ul ol menu dir table caption td th button object"),
        ("dt dd", "dt dd p", "dl table caption td th button object"),
        ("td th", "td th caption", "table"),
        ("tr", "td th tr caption colgroup", "table"),
        ("thead tbody tfoot", "td th tr thead tbody tfoot caption colgroup", "table"),
        ("option", "option", "select datalist optgroup"),
        ("optgroup", "option optgroup", "select"),
    )
    for name in names.split()
}


class Token(NamedTuple):
    """A stretch of text (``name`` empty), or a tag, or a whole element
    that is never article text (``text`` empty, ``skip`` true)."""

    name: str
    text: str
    in_link: bool = False
    in_content: bool = False
    skip: bool = False


def _never_text(name: str, rest: str) -> bool:
    if name in NEVER_TEXT:
        return True
    if not rest or name in CONTENT or name in ("html", "body"):
        return False
    named = {p.lower() for m in NAMING.finditer(rest) for p in NAME_PART.findall(m[1])}
    return not named.isdisjoint(NEVER_TEXT_NAMES) or bool(HIDDEN.search(rest))


def page_tokens(page: str) -> list[Token]:
    """Texts and tags of a page in order. A close tag also ends what was
    left open inside its element, a tag what can't hold it (``OMITTED_ENDS``),
    and the end of the page all that is still open."""
    tokens: list[Token] = []
    opened: list[tuple[str, int, bool]] = []
    # Where in ``opened`` the elements of each name are.
    places: defaultdict[str, list[int]] = defaultdict(list)
    at = 0

    def end_from(place: int) -> None:
        while len(opened) > place:
            last, start, never = opened.pop()
            places[last].pop()
            if never:
                del tokens[start:]
                tokens.append(Token(last, "", skip=True))

    def innermost(names: Iterable[str]) -> int:
        return max((places[n][-1] for n in names if places[n]), default=-1)

    def in_content() -> bool:
        return bool(places["article"] or places["main"])

    def add_text(piece: str) -> None:
        if piece and not piece.isspace():
            if places["head"]:
                end_from(places["head"][-1])
            tokens.append(Token("", html.unescape(piece), bool(places["a"]), in_content()))
        elif piece:
            tokens.append(Token("", " "))

    for m in TOKEN.finditer(page):
        add_text(page[at : m.start()])
        at = m.end()
        name = (m["name"] or "").lower()
        if not name:
            if m["raw"]:
                tokens.append(Token(m["raw"].lower(), "", skip=True))
            continue
        if m["close"]:
            if places[name]:
                end_from(places[name][-1])
            tokens.append(Token(name, "", in_content=in_content()))
            continue
        if places["head"] and name not in HEAD_ONLY:
            end_from(places["head"][-1])
        if name in OMITTED_ENDS:
            ends, within = OMITTED_ENDS[name]
            least = innermost(within)
            while (place := innermost(ends)) > least:
                end_from(place)
        tokens.append(Token(name, "", in_content=in_content()))
        if name not in VOID and not m["rest"].endswith("/"):
            opened.append((name, len(tokens) - 1, _never_text(name, m["rest"])))
            places[name].append(len(opened) - 1)
    add_text(page[at:])
    end_from(0)
    return tokens


def _feature(token: Token) -> str:
    if token.name:
        return "tag " + (token.name if token.name.isalnum() and len(token.name) <= 10 else "other")
    return "link word" if token.in_link else "word"


def learn_weights(pages: DataFrame, max_pages: int = LABELLED_PAGES) -> dict[str, float]:
    """Weight of each kind of token: the log odds of lying inside the named
    content of labelled pages, above zero for words and below for tags."""
    share = min(1.0, max_pages / max(pages.count(), 1))
    drawn = pages.filter(F.pmod(F.xxhash64("page_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, outside = Counter(), Counter()
        for batch in batches:
            for page in batch.column(0).to_pylist():
                tokens = page_tokens(page)
                if any(t.in_content for t in tokens):
                    for t in tokens:
                        (inside if t.in_content and not t.skip else outside)[_feature(t)] += len(t.text.split()) if not t.name else 1
        names = list(inside | outside)
        yield pa.RecordBatch.from_pydict({
            "feature": pa.array(names, pa.string()),
            "inside": pa.array([inside[n] for n in names], pa.int64()),
            "outside": pa.array([outside[n] for n in names], pa.int64()),
        })

    counted = (
        drawn.filter("html is not null").select("html")
        .mapInArrow(count, "feature string, inside long, outside long")
        .groupBy("feature").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
        # Names of tags are free text; the frequent ones are enough.
        .orderBy(F.desc(F.col("inside") + F.col("outside")), "feature").limit(500)
    )
    weights = {"word": 1.0, "link word": 0.2, "tag other": -1.0}
    for r in counted.collect():
        odds = math.log((r.inside + 1) / (r.outside + 1))
        weights[r.feature] = max(odds, 0.1) if "word" in r.feature else min(odds, -0.1)
    return weights


def best_region(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous run with the highest sum; the first
    of several, and an empty one where no score is above zero."""
    best, found, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, found = total, (start, i + 1)
    return found


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The page's article: blocks in page order, one per line, white space
    inside a block turned into single spaces. Empty when there is none."""
    if not page:
        return ""
    tokens = page_tokens(page)
    other = weights["tag other"]
    scores = [weights.get(_feature(t), other) if t.name else weights[_feature(t)] * len(t.text.split()) for t in tokens]
    start, end = best_region(scores)
    blocks, parts = [], []
    for t in tokens[start:end]:
        if not t.name:
            parts.append(t.text)
        elif t.name in INLINE and not t.skip:
            if t.name in ("br", "td", "th"):
                parts.append(" ")
        else:
            blocks.append(parts)
            parts = []
    texts = (" ".join("".join(b).split()) for b in [*blocks, parts])
    return "\n".join(t for t in texts if t)


def extract_main_text(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``pages`` with a string column ``text`` (replaced if it exists) in
    place of html. Null and empty pages give an empty text."""
    kept = pages.drop("text")
    names = [c for c in kept.columns if c != "html"]
    schema = kept.select(*[F.col(f"`{c}`") for c in names]).withColumn("text", F.lit("")).schema

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py(), weights) for x in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in names], texts], [*names, "text"])

    return kept.mapInArrow(extract, schema)


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, learn_weights(pages)).withColumn("n_chars", F.length("text").cast("long"))


ship_by_value(__name__)
