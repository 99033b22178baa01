"""Score texts with a hidden Markov language model over words.

Word counts come from all training documents. Frequent words are symbols of
their own; every other word is emitted as a class, by its length, and then as
itself within the class, by its share of the class's count. So each text gets
a proper probability whatever words it holds.

Latent states are trained by Baum-Welch: each task runs the forward and backward
recursions over its own documents and passes on expected counts, which
Spark adds up. Rounds go on until the likelihood of all training texts stops rising.
They start from a model fitted in the same way to a small part of the texts, which
saves most of the rounds over the whole. The scaled forward recursion gives a text's exact likelihood.

Counts of the most frequent words travel with the code, at most ``HEAD_WORDS`` of
them. Rarer words, of which a corpus has no bounded number, are joined by
shuffle, summed up per document first.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.common import most_frequent, stored
from postlens.sources.tables import read_table
from postlens.workers import ship_by_value

STATES = 6
SYMBOLS = 4000  # words with a symbol of their own
CLASSES = 16  # of the other words, by length
HEAD_WORDS = 200_000
GAIN = 1e-4  # in log10 per token: Baum-Welch ends when a round brings less
START_TOKENS = 2_000_000  # about as many give the model that training starts from
END = b"\n"  # closes every text; no word can equal it
CELLS = 400_000  # tokens, with padding, that one recursion holds


class Model(NamedTuple):
    """Probabilities of the first state, of the next one, and of symbols."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def first_model(frequency: np.ndarray, states: int = STATES) -> Model:
    """Each symbol leans towards one state, and states tend to stay."""
    lean = 0.3 + np.random.default_rng(3).random((states, len(frequency))) ** 4
    emit = lean * (frequency + 1e-9)
    move = np.full((states, states), 0.4 / states) + 0.6 * np.eye(states)
    return Model(np.full(states, 1 / states), move, emit / emit.sum(1, keepdims=True))


def _padded(texts: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts of similar length side by side: their places, codes, lengths."""
    order = sorted(range(len(texts)), key=lambda i: len(texts[i]))
    while order:
        size = max(1, CELLS // len(texts[order[-1]]))
        order, part = order[:-size], order[-size:]
        lengths = np.array([len(texts[i]) for i in part])
        codes = np.zeros((lengths.max(), len(part)), np.int64)
        for k, i in enumerate(part):
            codes[: lengths[k], k] = texts[i]
        yield np.array(part), codes, lengths


def _forward(model: Model, codes: np.ndarray, lengths: np.ndarray, keep: bool):
    """Log10 likelihood of each text; with ``keep`` also the scaled state
    probabilities, a row per state, and the scales. Texts come in order of length,
    so those that reach a place are the last ones: ``ended`` counts the others."""
    log, ended = np.zeros(codes.shape[1]), np.searchsorted(lengths, np.arange(len(codes)), "right")
    alpha = np.repeat(model.start[:, None], codes.shape[1] - ended[0], axis=1)
    kept, scales = [], []
    for t, row in enumerate(codes):
        if t:
            alpha = model.move.T @ alpha[:, ended[t] - ended[t - 1] :]
        alpha = alpha * model.emit.take(row[ended[t] :], axis=1)
        scale = alpha.sum(0)
        alpha /= scale
        log[ended[t] :] += np.log10(scale)
        if keep:
            kept.append(alpha)
            scales.append(scale)
    return log, kept, scales, ended


def likelihood(model: Model, texts: list[np.ndarray]) -> np.ndarray:
    """Log10 probability of each sequence of symbols, by the forward recursion."""
    out = np.zeros(len(texts))
    for part, codes, lengths in _padded(texts):
        out[part] = _forward(model, codes, lengths, keep=False)[0]
    return out


def expected_counts(model: Model, texts: list[np.ndarray]) -> Model:
    """How often each start, move and emission is expected in the texts."""
    return _expected(model, texts)[0]


def _expected(model: Model, texts: list[np.ndarray]) -> tuple[Model, float]:
    """Expected counts, and the summed log10 likelihood of the texts."""
    logs = 0.0
    start, move, emit = (np.zeros_like(x) for x in model)
    for _, codes, lengths in _padded(texts):
        log, alphas, scales, ended = _forward(model, codes, lengths, keep=True)
        logs += float(log.sum())
        beta = np.ones((len(start), 0))
        for t in range(len(codes) - 1, -1, -1):
            # Texts that end here join those that go on.
            beta = np.concatenate([np.ones((len(start), alphas[t].shape[1] - beta.shape[1])), beta], axis=1)
            seen = model.emit.take(codes[t, ended[t] :], axis=1) * beta / scales[t]
            alphas[t] = alphas[t] * beta
            if t:
                move += model.move * (alphas[t - 1][:, ended[t] - ended[t - 1] :] @ seen.T)
                beta = model.move @ seen
        start += alphas[0].sum(1)
        flat, gammas = np.concatenate([row[n:] for row, n in zip(codes, ended, strict=True)]), np.concatenate(alphas, axis=1)
        for k in range(len(emit)):
            emit[k] += np.bincount(flat, gammas[k], emit.shape[1])
    return Model(start, move, emit), logs


def count_words(docs: DataFrame) -> DataFrame:
    """word (UTF-8 bytes) and n, over all texts; each text has one END."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                found.update((text.as_py() or b"").lower().split())
                found[END] += 1
                if len(found) > 400_000:
                    yield counted()
                    found.clear()
        yield counted()

    return docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).filter("n > 0")


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score.

    ``training`` says which rows the model learns from. base_score is the
    sum of log10((c + 1) / (N + 1 * (V + 1))) over the tokens, with c a token's
    count, N all tokens and V the distinct ones in training. score is the model's log10
    probability of the text. Null texts count as empty ones, which hold the
    end alone; without training rows every token is unknown. Each row gives
    one result; rows that repeat a doc_id and text repeat it.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("learn"))
    vocabulary = stored(count_words(docs.filter("learn")), "vocabulary")
    total, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    whole = float(total + distinct + 1)
    head = sorted(most_frequent(vocabulary, HEAD_WORDS).collect(), key=lambda r: (-r.n, r.word))
    counts = np.array([r.n for r in head], np.float64)
    place = {bytes(r.word): i for i, r in enumerate(head)}
    symbols = min(SYMBOLS, len(head))

    # Totals of each class of words without a symbol, from all such words.
    size = F.least(F.length(F.col("word").cast("string")), F.lit(CLASSES)) - 1
    sums = vocabulary.groupBy(size.alias("class")).agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()
    class_n, class_v = np.zeros(CLASSES), np.zeros(CLASSES)
    for r in sums:
        class_n[r["class"]], class_v[r["class"]] = r.n, r.v
    lengths = np.array([min(len(w.decode(errors="replace")), CLASSES) - 1 for w in place], np.int64)
    np.subtract.at(class_n, lengths[:symbols], counts[:symbols])
    np.subtract.at(class_v, lengths[:symbols], 1)
    class_all = class_n + class_v + 1
    codes_of = np.where(np.arange(len(head)) < symbols, np.arange(len(head)), symbols + lengths)
    base_of = np.log10((counts + 1) / whole)
    own_of = np.where(np.arange(len(head)) < symbols, 0, np.log10((counts + 1) / class_all[lengths]))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, known, base, own, codes, rare = [], [], [], [], [], []
            for text in batch.column(1).cast(pa.binary()):
                words = [*(text.as_py() or b"").lower().split(), END]
                at = np.fromiter((place.get(w, -1) for w in words), np.int64, len(words))
                found = at >= 0
                code = np.empty(len(at), np.int16)
                code[found] = codes_of[at[found]]
                left = [words[i] for i in np.flatnonzero(~found)]
                code[~found] = [symbols + min(len(w.decode(errors="replace")), CLASSES) - 1 for w in left]
                n.append(len(words))
                known.append(int(found.sum()))
                base.append(float(base_of[at[found]].sum()))
                own.append(float(own_of[at[found]].sum()))
                codes.append(code.tobytes())
                rare.append([{"word": w, "times": c} for w, c in Counter(left).items()])
            rares = pa.array(rare, pa.list_(pa.struct([("word", pa.binary()), ("times", pa.int64())])))
            columns = [batch.column(0), pa.array(n), pa.array(known, pa.int64()), pa.array(base), pa.array(own), pa.array(codes, pa.binary()), batch.column(2), rares]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "known", "base", "own", "codes", "learn", "rare"])

    encoded = docs.mapInArrow(
        encode,
        f"doc_id {kind}, n_tokens long, known long, base double, own double, codes binary, learn boolean, rare array<struct<word:binary,times:long>>",
    )
    encoded = stored(encoded.withColumn("row", F.monotonically_increasing_id()), "encoded")

    frequency = np.concatenate([counts[:symbols], class_all])
    model = first_model(frequency / frequency.sum())
    if total:
        training_codes = encoded.filter("learn").select("codes")
        parts = int(total // START_TOKENS)
        if parts > 1:
            part = training_codes.filter(F.pmod(F.xxhash64("codes"), F.lit(parts)) == 0)
            model = _trained(stored(part, "start"), model, frequency)
        model = _trained(training_codes, model, frequency)

    def likelihoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [np.frombuffer(x.as_py(), np.int16) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(likelihood(model, texts))], ["row", "model"])

    # Words outside the head: known ones have a count, others count as 0.
    rare = encoded.select("row", F.inline("rare")).join(vocabulary, "word", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    per_class = F.get(F.array(*[F.lit(float(x)) for x in class_all]), size)
    rare = rare.groupBy("row").agg(
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more"),
        F.sum(F.col("times") * F.log10((F.col("n") + 1) / whole)).alias("rare_base"),
        F.sum(F.col("times") * F.log10((F.col("n") + 1) / per_class)).alias("rare_own"),
    )
    scored = encoded.select("row", "codes").mapInArrow(likelihoods, "row long, model double")
    zero = F.lit(0.0)
    return encoded.select("row", "doc_id", "n_tokens", "known", "base", "own").join(scored, "row").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", zero)).alias("base_score"),
        (F.col("model") + F.col("own") + F.coalesce("rare_own", zero)).alias("score"),
    )


def _trained(codes: DataFrame, model: Model, frequency: np.ndarray) -> Model:
    """Baum-Welch over all texts in ``codes`` until a round gains next to nothing."""
    before = -np.inf
    while True:
        model, level = _improved(codes, model, frequency)
        if level - before < GAIN:
            return model
        before = level


def _improved(codes: DataFrame, model: Model, frequency: np.ndarray) -> tuple[Model, float]:
    """One round of Baum-Welch over all texts, and their log10 likelihood per
    token before it."""
    sizes = [*(x.size for x in model), 1, 1]

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(sum(sizes))
        for batch in batches:
            texts = [np.frombuffer(x.as_py(), np.int16) for x in batch.column(0)]
            counts, logs = _expected(model, texts)
            total += np.concatenate([*(x.ravel() for x in counts), [logs, sum(map(len, texts))]])
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["cell", "n"])

    # As many rows as the model has numbers, whatever the size of the corpus.
    summed = codes.mapInArrow(expect, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(sum(sizes))
    total[summed["cell"].to_numpy()] = summed["n"].to_numpy()
    level = total[-2] / max(1, total[-1])
    start, move, emit = (x.reshape(y.shape) for x, y in zip(np.split(total[:-2], np.cumsum(sizes)[:2]), model, strict=True))
    start, move, emit = start + 0.1, move + 0.1, emit + frequency / frequency.sum()
    return Model(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(1, keepdims=True)), level


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a model of the others. A seventh
    of the ids is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = score_texts(read_table(spark, folder, "documents"), ~held_out)
    return scored.withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


ship_by_value(__name__)
