"""Find e-mail addresses, IP addresses, card and phone numbers, also when
they are disguised, with exact positions in the original text.

A plain scan finds identifiers as written. Texts that hold anything a disguise
may consist of are then rewritten by transducers, which turn look-alike letters, digits
spelled as words and forms such as ``name (at) host (dot) org`` into plain
characters. They record where each rewritten piece came from. The same scan
runs on the rewritten text, and what it finds is mapped back to the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.sources.tables import read_table
from postlens.workers import ship_by_value

KINDS = ("email", "ip", "card", "phone")

MAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
MAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match can only start where a run of digits does. The digit comes before
# that check, so the search steps over all other characters at once.
IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

DIGIT_WORDS = ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine")
_WORD = "(?:" + "|".join(DIGIT_WORDS) + ")"
DIGIT_WORD = re.compile("|".join(f"({word})" for word in DIGIT_WORDS), re.IGNORECASE)
# Greek, Cyrillic, Arabic and Indic digits, dashes and spaces, full-width forms.
FOREIGN = re.compile("[ ­Ͱ-ϿЀ-ӿ٠-٩۰-۹०-९ -―⁠−﹒﹫！-～]+")
# Letters that look like Latin ones.
LOOKALIKES = dict(zip("аеорсхуіјѕкмтвнАЕОРСХУІЈЅКМТВНοανρικΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcxyijskmtbhAEOPCXYIJSKMTBHoavpikABEZHIKMNOPTYX", strict=True))
INVISIBLE = "­​‌‍⁠"


def _plain_char(char: str) -> str:
    if char in LOOKALIKES:
        return LOOKALIKES[char]
    if char.isdecimal():
        return str(unicodedata.decimal(char))
    if unicodedata.category(char) == "Pd" or char == "−":
        return "-"
    same = unicodedata.normalize("NFKC", char)
    return same if len(same) == 1 else char


# Foreign characters and the plain one that each stands for.
PLAIN_CHARS = {ord(c): c if c in INVISIBLE else _plain_char(c) for c in "".join(FOREIGN.findall("".join(map(chr, range(0x10000)))))}

# Endings that tell "jo at example dot org" from "me at the dot on the map".
ENDINGS = "(?:com|org|net|edu|gov|info|biz|io|co|uk|eu|de|fr)"
_DOT = r"(?:\s+dot\s+|\s*[(\[{<]\s*(?:dot|\.)\s*[)\]}>]\s*|\.)"

# A bracket with the blanks before it. These are only tried from their first
# one, so a long run of blanks is read once.
_OPEN = r"(?:(?<!\s)\s+)?[(\[{<]"

# What the transducers rewrite besides single characters, tried in this order at
# each position.
DISGUISE = re.compile(
    rf"(?P<at>{_OPEN}"
    r"\s*(?:at|@)\s*[)\]}>]\s*|&#64;|&commat;"
    rf"|(?<=\w)\s+at\s+(?=(?:[\w-]+{_DOT})+{ENDINGS}\b))"
    rf"|(?P<dot>{_OPEN}"
    r"\s*(?:dot|\.)\s*[)\]}>]\s*|(?<=\w)\s+dot\s+(?=\w))"
    rf"|(?P<plus>\bplus\s+(?=[0-9]|{_WORD}\b))"
    rf"|(?P<digit>\b{_WORD}\b(?:[\s,]+(?={_WORD}\b))?)"
    f"|(?P<invisible>[{INVISIBLE}])",
    re.IGNORECASE,
)
# A disguise begins with a character outside words or right after one. This finds
# those where one may begin, far faster than trying DISGUISE at every character.
# Single letters are looked at first, as they rule most places out.
MAY_BEGIN = re.compile(
    rf"\W(?:(?=[efnopstz])(?=(?:plus|{_WORD})\b)"
    rf"|(?<=[&(\[{{<{INVISIBLE}])"
    r"|(?=[\s(\[{<ad])(?<!\s\s)(?=\s*(?:[(\[{<]|(?:at|dot)\s)))",
    re.IGNORECASE,
)

# "Buy it at shop.com" names a place, "ask jo at shop.com" an address. With a host
# written plainly, the word before "at" must look like a mail name or be introduced as one.
PLAIN_HOST = re.compile(rf"[\w-]+(?:\.[\w-]+)*\.{ENDINGS}\b", re.IGNORECASE)
MAIL_BEFORE = re.compile(
    r"(?:\b(?:ask|contact|e-?mail|mail|message|reach|write(?:\s+to)?)(?:\s+is)?:?\s+\w+|\b[a-z]\w*[._+][a-z]\w*|\b[a-z]+[0-9]+)\Z",
    re.IGNORECASE,
)
PRONOUN_BEFORE = re.compile(r"\b(?:her|him|it|me|them|this|us|you)\Z", re.IGNORECASE)
# Characters before "at" that are looked at.
NAME_CHARS = 80


def _names_a_place(text: str, m: re.Match) -> bool:
    if m.lastgroup != "at" or m[0].strip().lower() != "at" or not PLAIN_HOST.match(text, m.end()):
        return False
    before = text[max(0, m.start() - NAME_CHARS) : m.start()]
    return bool(PRONOUN_BEFORE.search(before)) or not MAIL_BEFORE.search(before)


class Span(NamedTuple):
    kind: int
    start: int
    end: int
    disguised: bool


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of identifiers as written, leftmost first and
    without overlap in each kind. Candidates that fail their check are
    dropped and not tried again from a later start."""
    found = []
    if "@" in text:
        last = 0
        for m in MAIL_HOST.finditer(text):
            start = m.start()
            while start > last and text[start - 1] in MAIL_NAME:
                start -= 1
            if start < m.start():
                found.append((0, start, last := m.end()))
    if DIGIT.search(text):
        for m in IP.finditer(text):
            if all(len(x) <= 3 and int(x) <= 255 for x in (p.lstrip("0") or "0" for p in m[0].split("."))):
                found.append((1, *m.span()))
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _luhn(digits):
                found.append((2, *m.span()))
        if "+" in text:
            for m in PHONE.finditer(text):
                if 9 <= len(DIGIT.findall(m[0])) <= 15:
                    found.append((3, *m.span()))
    return found


def disguises(text: str) -> Iterator[re.Match]:
    """The matches of DISGUISE, leftmost first and without overlap."""
    end = 0
    for begin in chain((0,), chain.from_iterable(m.span() for m in MAY_BEGIN.finditer(text))):
        if begin >= end and (m := DISGUISE.match(text, begin)):
            yield m
            end = m.end()


def _plain(m: re.Match) -> str:
    if m.lastgroup == "digit":
        return str(DIGIT_WORD.match(m[0]).lastindex - 1)
    return {"at": "@", "dot": ".", "plus": "+", "invisible": ""}[m.lastgroup]


class Rewritten:
    """A text after the transducers, with the source of every character."""

    def __init__(self, text: str):
        parts, at, length = [], 0, 0
        plain = FOREIGN.sub(lambda m: m[0].translate(PLAIN_CHARS), text)
        # Where each part begins after rewriting, and its source span.
        self.begins, self.sources = [], []
        for m in disguises(text):
            if _names_a_place(text, m):
                continue
            for piece, start, end in ((plain[at : m.start()], at, m.start()), (_plain(m), *m.span())):
                if piece:
                    parts.append(piece)
                    self.begins.append(length)
                    self.sources.append((start, end, len(piece) == end - start))
                    length += len(piece)
            at = m.end()
        parts.append(plain[at:])
        self.begins.append(length)
        self.sources.append((at, len(text), True))
        self.text = "".join(parts)

    def source(self, start: int, end: int) -> tuple[int, int, bool]:
        """Source span of a span of the rewritten text, and whether any
        character in it was rewritten."""
        first, last = bisect_right(self.begins, start) - 1, bisect_right(self.begins, end - 1) - 1
        a, b = self.sources[first], self.sources[last]
        begin = a[0] + (start - self.begins[first] if a[2] else 0)
        stop = b[0] + end - self.begins[last] if b[2] else b[1]
        return begin, stop


def find_spans(text: str) -> list[Span]:
    """All identifiers of a text, ordered by kind and start. A disguised
    one that overlaps a plain one of its kind is not reported again."""
    found = [Span(*x, False) for x in plain_spans(text)]
    new = Rewritten(text)
    if new.text != text:
        starts, ends = ([[s[i] for s in found if s.kind == k] for k in range(len(KINDS))] for i in (1, 2))
        last = [0] * len(KINDS)
        for kind, start, end in plain_spans(new.text):
            begin, stop = new.source(start, end)
            source = text[begin:stop]
            begin, stop = begin + len(source) - len(source.lstrip()), stop - len(source) + len(source.rstrip())
            before = bisect_left(starts[kind], stop)
            if begin >= last[kind] and (not before or ends[kind][before - 1] <= begin):
                found.append(Span(kind, begin, stop, True))
                last[kind] = stop
    return sorted(found)


def personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and spans: an array of kind, start, end (code points, end
    exclusive), disguised and the text found, by kind and start.

    Null and empty texts have no spans. Every row of ``docs`` gives one row;
    columns other than doc_id and text are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_()), ("found", pa.string())])
        for batch in batches:
            spans = [
                [(KINDS[s.kind], s.start, s.end, s.disguised, t[s.start : s.end]) for s in find_spans(t)] if t else []
                for t in (x.as_py() for x in batch.column(1))
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(item))], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, spans array<struct<kind:string,start:long,end:long,disguised:boolean,found:string>>"
    )


def masked(text: str | None) -> str | None:
    """The text with each identifier replaced by its kind in angle brackets.
    Where identifiers overlap, the one that starts first names them."""
    if not text or not (spans := sorted(find_spans(text), key=lambda s: (s.start, -s.end))):
        return text
    out, at = [], 0
    for s in spans:
        if s.start >= at:
            out += [text[at : s.start], f"<{KINDS[s.kind]}>"]
        at = max(at, s.end)
    return "".join([*out, text[at:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with identifiers in ``text`` masked; other columns as they are."""

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            k = batch.schema.get_field_index("text")
            texts = pa.array([masked(x.as_py()) for x in batch.column(k)], pa.string())
            yield batch.set_column(k, "text", texts)

    return docs.mapInArrow(mask, docs.schema)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: plain identifiers by kind, a digest of their places,
    and the places of all identifiers, disguised ones included."""
    plain = F.filter("spans", lambda s: ~s["disguised"])
    counts = [_count("plain", kind).alias(f"n_{kind}") for kind in KINDS]
    return personal_data(read_table(spark, folder, "documents")).withColumn("plain", plain).select(
        "doc_id", *counts, F.sha2(_listed(F.col("plain")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size("plain")).cast("long").alias("n_disguised"),
    )


ship_by_value(__name__)
