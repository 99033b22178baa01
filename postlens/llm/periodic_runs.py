"""Find stretches of a text that repeat themselves word for word.

A run of period p is a stretch of words in which words p apart are the same
and which no neighbouring word extends. It shows as a maximal pair: two
occurrences, p words apart, of one sequence of words that differ in the word
to their left and in the word to their right. A text's pairs come from its
LCP intervals, the groups of suffixes that begin with the same words.

1. Only words that begin a sequence of three which occurs again in the text
   can start a pair of use here, so only these suffixes are sorted.
2. Intervals form bottom up, from the longest common beginning to the
   shortest. Each keeps the positions of its suffixes in order.
3. Where two intervals join, their common length is exact, so the pair ends
   to the right. Neighbouring positions whose left words belong to different
   classes end to the left as well: they are a maximal pair.
4. A pair is a run if its distance is at most a third of its length. Nothing
   has to be extended or checked against the text.

Only neighbours matter: a position between the two would give a smaller
period for the same stretch. Joining the smaller interval into the larger
one keeps the work near n log n for any text.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from postlens.workers import ship_by_value

# A run repeats its period at least so often, and has at least so many words.
MIN_REPEATS = 4
MIN_WORDS = 6


def _starts(keys: np.ndarray) -> np.ndarray:
    """For sorted keys, the index at which each one's group begins."""
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return np.repeat(new, np.diff(np.append(new, len(keys))))


def repeated_suffixes(codes: np.ndarray) -> np.ndarray:
    """Suffixes that share their first three words with another, in
    alphabetical order of word numbers (a suffix's end comes before any word)."""
    n = len(codes)
    if n < 4:
        return np.zeros(0, np.int64)
    # Zeros stand behind the last word.
    padded = np.concatenate([codes + 1, [0, 0]])
    kinds = padded.max() + 1
    triple = padded[:n] * kinds + padded[1 : n + 1]
    if kinds >= 2**21:
        triple = np.unique(triple, return_inverse=True)[1].astype(np.int64)
    triple = triple * kinds + padded[2:]
    order = np.argsort(triple, kind="stable")
    starts = _starts(triple[order])
    shared = np.bincount(starts)[starts] > 1
    if not shared.any():
        return np.zeros(0, np.int64)
    # A suffix's name is the place of its group among all.
    names = np.empty(n, np.int64)
    names[order] = starts
    kept = order[shared]
    active, known = kept, 3
    while len(active):
        after = active + known
        then = np.where(after < n, names[np.minimum(after, n - 1)] + 1, 0)
        by = np.lexsort((then, names[active]))
        active, then, first = active[by], then[by], names[active[by]]
        group = _starts(first)
        both = np.concatenate([[True], (first[1:] != first[:-1]) | (then[1:] != then[:-1])])
        new = np.flatnonzero(both)
        size = np.diff(np.append(new, len(active)))
        sub = np.repeat(new, size)
        names[active] = first + sub - group
        active, known = active[np.repeat(size, size) > 1], 2 * known
    return kept[np.argsort(names[kept])]


def common_lengths(words: Sequence[int], suffixes: np.ndarray) -> list[int]:
    """How many words each suffix shares with the one after it in order."""
    following = dict(zip(suffixes[:-1].tolist(), suffixes[1:].tolist(), strict=True))
    n, found, h, last = len(words), {}, 0, -2
    for i in sorted(following):
        # The text's next suffix shares at least one word less, if three are left.
        h = h - 1 if i == last + 1 and h > 3 else 0
        j = following[i]
        end = n - max(i, j)
        while h < end and words[i + h] == words[j + h]:
            h += 1
        found[i], last = h, i
    return [found[i] for i in suffixes[:-1].tolist()]


def text_runs(codes: np.ndarray, min_repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """start, length and smallest period of every run of a text, given as
    numbers of its words, by start and then period."""
    if min_repeats < 4:
        raise ValueError("runs of fewer than four repeats may hide from sequences of three words")
    suffixes = repeated_suffixes(codes)
    if not len(suffixes):
        return []
    words = codes.tolist()
    shared = common_lengths(words, suffixes)
    left = [-1, *words]  # the class of the word before each position
    runs: dict[tuple[int, int], int] = {}

    def pair(x: int, y: int, length: int) -> None:
        period = y - x
        if period * (min_repeats - 1) <= length and period + length >= min_words and left[x] != left[y]:
            stretch = (x, period + length)
            runs[stretch] = min(period, runs.get(stretch, period))

    open_: list[tuple[list[int], int]] = []
    for i, suffix in enumerate(suffixes.tolist()):
        here, following = [suffix], shared[i] if i < len(shared) else 0
        while open_ and open_[-1][1] >= following:
            there, length = open_.pop()
            small, large = (here, there) if len(here) < len(there) else (there, here)
            for x in small:
                at = bisect_left(large, x)
                if at:
                    pair(large[at - 1], x, length)
                if at < len(large):
                    pair(x, large[at], length)
            if len(small) < 8:
                for x in small:
                    insort(large, x)
            else:
                large += small
                large.sort()
            here = large
        # Suffixes that share fewer than three words have no run in common.
        if following >= 3:
            open_.append((here, following))
        else:
            open_.clear()
    return sorted(((s, n, p) for (s, n), p in runs.items()), key=lambda r: (r[0], r[2]))


def numbered_words(text: str | None) -> tuple[list[bytes], np.ndarray]:
    """The words of a text, between runs of ASCII white space, and a number
    for each distinct one."""
    words = (text or "").encode().split()
    numbers = dict(zip(dict.fromkeys(words), range(len(words)), strict=False))
    return words, np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words but for what repeats the beginning of a run."""
    if runs:
        edges = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            edges[start + period] += 1
            edges[start + length] -= 1
        words = [w for w, covered in zip(words, np.cumsum(edges).tolist(), strict=False) if not covered]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, min_repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS) -> DataFrame:
    """The runs of every text in ``docs`` (doc_id, text) and what is left
    when each is reduced to one period.

    Returns per row: doc_id; n_words; runs, an array of start (word number
    from 0), length and period, by start and then period; and collapsed, the
    words that stay, with one space between them. A null or empty text has no
    words, no runs and an empty collapsed text. Repeated rows are answered
    each for itself; other columns are left out.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                n_words, runs, texts = [], [], []
                for text in part.column(1).to_pylist():
                    words, codes = numbered_words(text)
                    found = text_runs(codes, min_repeats, min_words)
                    n_words.append(len(words))
                    runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
                    texts.append(collapsed(words, found).decode())
                columns = [
                    part.column(0), pa.array(n_words, pa.int64()), pa.array(runs, pa.list_(run)), pa.array(texts, pa.string()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(
        find,
        f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string",
    )


ship_by_value(__name__)
