"""Token ids of many texts at once, with each distinct word tokenized once."""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from postlens.workers import ship_by_value

# Distinct words whose ids a worker keeps before it starts afresh.
KEPT_WORDS = 1_000_000
# Words whose ids are put together in one step, which bounds its memory.
STEP_WORDS = 500_000


MARKS = ".,;:!?"


def _joined(ids: np.ndarray, first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The slices of ``ids`` that begin at ``first``, one after another."""
    return ids[np.repeat(first - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())]


class WordTokens:
    """Tokenizes texts through a store of word ids when the tokenizer treats
    each word by itself, and text by text otherwise."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        with open(tokenizer_file, encoding="utf-8") as f:
            definition = f.read()
        self.tokenizer = Tokenizer.from_str(definition)
        a, b, both = self._each(["one", "two", " one\ttwo\n"])
        self.by_word = [*a, *b] == [*both]
        # Which ids end a piece of text, for vocabularies that mark it.
        suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        self.ends = np.zeros(self.tokenizer.get_vocab_size() if suffix else 0, bool)
        if suffix:
            self.ends[[i for t, i in self.tokenizer.get_vocab().items() if t.endswith(suffix)]] = True
        # Marks that the tokenizer splits from the word before them.
        word, *ended = self._each(["one", *[f"one{m}" for m in MARKS]])
        self.marks = {m for m, x, y in zip(MARKS, ended, self._each([*MARKS]), strict=True) if [*x] == [*word, *y]}
        self._forget()

    def _each(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype="<u4") for x in found]

    def _forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.ids = np.zeros(0, "<u4")
        self.first = np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> None:
        """Stores the ids of new words.

        A word of letters with a mark behind it is put together from both.
        Words of letters go through the tokenizer as one text, which takes
        half the time. If it holds as many ends as words, each word has one
        and can be told apart; otherwise each goes by itself."""
        marked = [w for w in words if w[-1:] in self.marks and w[:-1].isalpha()]
        if marked:
            alone = dict.fromkeys(w for w in words if not (w[-1:] in self.marks and w[:-1].isalpha()))
            parts = [x for w in marked for x in (w[:-1], w[-1])]
            alone.update(dict.fromkeys(x for x in parts if x not in self.rows))
            words = list(alone)
        letters = [w for w in words if w.isalpha()] if len(self.ends) else []
        joined = self._each([" ".join(letters)])[0]
        cuts = np.flatnonzero(self.ends[joined]) if letters else []
        if len(cuts) != len(letters):
            letters, joined, cuts = [], joined[:0], []
        other = [w for w in words if not w.isalpha()] if letters else words
        singles = self._each(other)
        counts = np.concatenate([np.diff(cuts, prepend=-1), [len(x) for x in singles]])
        self._store(letters + other, np.concatenate([joined, *singles]), counts)
        if marked:
            rows = np.fromiter(map(self.rows.__getitem__, parts), np.int64, len(parts))
            counts = np.diff(self.first)[rows]
            self._store(marked, _joined(self.ids, self.first[rows], counts), counts[::2] + counts[1::2])

    def _store(self, words: list[str], ids: np.ndarray, counts: np.ndarray) -> None:
        self.rows.update(zip(words, range(len(self.rows), len(self.rows) + len(words)), strict=True))
        self.ids = np.concatenate([self.ids, ids]).astype("<u4")
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(counts)]).astype(np.int64)

    def of(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, each text ended by
        ``end_id``, and how many belong to each. A null text counts as empty."""
        texts = texts.fill_null("")
        if not self.by_word:
            each = [np.append(x, np.uint32(end_id)) for x in self._each(texts.to_pylist())]
            return np.concatenate([np.zeros(0, "<u4"), *each]), np.array([len(x) for x in each], np.int64)
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        kinds = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.rows) + len(kinds) > KEPT_WORDS:
            self._forget()
        new = [w for w in kinds if w not in self.rows]
        if new:
            self._learn(new)
        rows = np.fromiter(map(self.rows.__getitem__, kinds), np.int64, len(kinds))[words.indices.to_numpy()]
        # One more word stands at the end of each text: the end id.
        ends = np.cumsum(pc.list_value_length(split).to_numpy())
        rows = np.insert(rows, ends, len(self.first) - 1)
        ids = np.append(self.ids, np.uint32(end_id))
        first = np.append(self.first, len(self.ids) + 1)
        counts = np.diff(first)[rows]
        total = np.concatenate([[0], np.cumsum(counts)])
        steps = [slice(at, at + STEP_WORDS) for at in range(0, len(rows), STEP_WORDS)]
        out = [_joined(ids, first[rows[s]], counts[s]) for s in steps]
        lengths = np.diff(total[np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])])
        return np.concatenate([np.zeros(0, "<u4"), *out]), lengths


ship_by_value(__name__)
