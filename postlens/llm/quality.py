"""Score the quality of whole texts with a small convolutional network over
their UTF-8 bytes, written in numpy.

Each byte becomes a short learned vector. Learned filters eight bytes wide
slide over the text in steps of four. Their responses are max-pooled in
overlapping chunks of 512 bytes that cover the whole document, and the
chunks' mean and maximum combine into one probability. No language, source
or id is an input, and a text of any length is scored to its end.

The network has about two thousand weights. It is fitted in the driver
process on at most ``TRAIN_ROWS`` labelled documents, and scoring runs in
Arrow batches on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.sources.tables import read_table
from postlens.workers import ship_by_value

# Labelled documents that the network is fitted on, drawn by hash of the id.
TRAIN_ROWS = 6000
# Of a longer training text, evenly spread blocks of this many bytes in all.
TRAIN_BYTES = 16_384
PREDICT_FROM = 0.7

STEP = 4  # bytes between filter positions; a filter sees two steps
POSITIONS = 64  # in a block; a chunk is two neighbouring blocks
BLOCK = STEP * POSITIONS
BYTE_DIMS = 6
FILTERS = 24


def _blocks(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, each padded with zeros to whole blocks,
    and the block at which each text starts."""
    counts = np.array([len(t) // BLOCK + 1 for t in texts])
    joined = b"".join([t.ljust(n * BLOCK, b"\0") for t, n in zip(texts, counts.tolist(), strict=True)])
    return np.frombuffer(joined, np.uint8), np.concatenate([[0], np.cumsum(counts)[:-1]])


class ByteNetwork:
    """The weights, the forward pass and fitting by gradient descent."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed)
        width = STEP * BYTE_DIMS
        self.w = {
            "bytes": draw.normal(0, 0.5, (256, BYTE_DIMS)),
            "near": draw.normal(0, width**-0.5, (width, FILTERS)),
            "next": draw.normal(0, width**-0.5, (width, FILTERS)),
            "bias": np.zeros(FILTERS),
            "mean": draw.normal(0, 0.1, FILTERS),
            "max": draw.normal(0, 0.1, FILTERS),
            "out": np.zeros(1),
        }
        self.w = {k: v.astype(np.float32) for k, v in self.w.items()}

    def _forward(self, texts: list[bytes]) -> dict[str, np.ndarray]:
        w = self.w
        data, starts = _blocks(texts)
        seen = w["bytes"][data].reshape(-1, STEP * BYTE_DIMS)
        # What follows a text's last position is padding, not the next text.
        after = np.empty_like(seen)
        after[:-1] = seen[1:]
        ends = np.append(starts[1:], len(data) // BLOCK) * POSITIONS - 1
        after[ends] = np.tile(w["bytes"][0], STEP)
        found = (seen @ w["near"] + after @ w["next"]).reshape(-1, POSITIONS, FILTERS)
        block = np.maximum(found.max(1) + w["bias"], 0)
        chunk = block.copy()
        np.maximum(block[:-1], block[1:], out=chunk[:-1])
        last = ends // POSITIONS
        chunk[last] = block[last]
        sizes = np.diff(np.append(starts, len(block)))[:, None]
        mean = np.add.reduceat(chunk, starts) / sizes
        top = np.maximum.reduceat(chunk, starts)
        logit = mean @ w["mean"] + top @ w["max"] + w["out"]
        return dict(data=data, starts=starts, seen=seen, after=after, found=found, block=block, chunk=chunk,
                    last=last, sizes=sizes, mean=mean, top=top, logit=logit)

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability of label 1 for each text."""
        return 1 / (1 + np.exp(-self._forward(texts)["logit"].astype(np.float64)))

    def _gradient(self, texts: list[bytes], labels: np.ndarray) -> dict[str, np.ndarray]:
        w, s = self.w, self._forward(texts)
        error = ((1 / (1 + np.exp(-s["logit"])) - labels) / len(texts)).astype(np.float32)
        g = {"out": error.sum(keepdims=True), "mean": error @ s["mean"], "max": error @ s["top"]}
        doc = np.repeat(np.arange(len(texts)), s["sizes"][:, 0])
        d_chunk = (error / s["sizes"][:, 0])[doc, None] * w["mean"]
        at_top = s["chunk"] == s["top"][doc]
        d_chunk += at_top * (error[:, None] * w["max"] / np.add.reduceat(at_top, s["starts"], dtype=np.float32))[doc]
        # A chunk's maximum is its own block's or that of the next one.
        own = np.ones_like(at_top)
        own[:-1] = s["block"][:-1] >= s["block"][1:]
        own[s["last"]] = True
        d_block = d_chunk * own
        d_block[1:] += (d_chunk * ~own)[:-1]
        d_block *= s["block"] > 0
        g["bias"] = d_block.sum(0)
        place = s["found"].argmax(1) + POSITIONS * np.arange(len(d_block))[:, None]
        g["near"] = np.einsum("nf,nfd->df", d_block, s["seen"][place])
        g["next"] = np.einsum("nf,nfd->df", d_block, s["after"][place])
        steps = np.append(s["data"].reshape(-1, STEP), np.zeros((1, STEP), np.uint8), axis=0)
        g["bytes"] = np.zeros_like(w["bytes"])
        for name, shift in (("near", 0), ("next", 1)):
            back = np.einsum("nf,df->nfd", d_block, w[name]).reshape(-1, BYTE_DIMS)
            codes = steps[np.minimum(place + shift, len(steps) - 1)].ravel()
            for d in range(BYTE_DIMS):
                g["bytes"][:, d] += np.bincount(codes, back[:, d], 256)
        return g

    def fit(self, texts: list[bytes], labels: list[int], steps: int = 900, batch: int = 48, rate: float = 0.01) -> ByteNetwork:
        """Adam with a falling rate and weight decay, over shuffled batches."""
        y = np.array(labels, np.float32)
        share = (y.sum() + 1) / (len(y) + 2)
        self.w["out"][:] = np.log(share / (1 - share))
        if not 0 < y.sum() < len(y):
            self.w["mean"][:] = self.w["max"][:] = 0  # one class: its share is the score
            return self
        draw = np.random.default_rng(11)
        first, second = ({k: np.zeros_like(v) for k, v in self.w.items()} for _ in range(2))
        order = np.empty(0, int)
        for step in range(1, steps + 1):
            if len(order) < batch:
                order = np.append(order, draw.permutation(len(y)))
            pick, order = order[:batch], order[batch:]
            speed = rate * (1 - (step - 1) / steps)
            for k, g in self._gradient([texts[i] for i in pick], y[pick]).items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                move = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
                self.w[k] -= (speed * (move + 0.01 * self.w[k])).astype(np.float32)
        return self


def _training_bytes(text: str) -> bytes:
    data = text.encode()
    if len(data) <= TRAIN_BYTES:
        return data
    blocks = np.linspace(0, len(data) // BLOCK - 4, TRAIN_BYTES // BLOCK // 4).astype(int) * BLOCK
    return b"".join(data[b : b + 4 * BLOCK] for b in blocks)


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = TRAIN_ROWS) -> ByteNetwork:
    """A network fitted on labelled documents (doc_id, quality 0 or 1).

    Takes about ``max_rows`` of them, chosen by hash of doc_id, so memory in
    the driver process is bounded; null labels are left out and null texts
    count as empty. Without labels of both classes the score is constant.
    """
    known = labels.select("doc_id", "quality").filter("quality in (0, 1) and doc_id is not null")
    share = min(1.0, max_rows / max(known.count(), 1))
    drawn = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(drawn), "doc_id")
        .select("doc_id", "quality", "text")
        .collect()
    )
    rows.sort()
    return ByteNetwork().fit([_training_bytes(r.text) for r in rows], [r.quality for r in rows])


def quality_scores(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``docs`` with a double column ``score`` (replaced if it exists).
    A null text is scored as an empty one."""
    docs = docs.drop("score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            k = batch.schema.get_field_index("text")
            texts = [x.as_buffer().to_pybytes() if x.is_valid else b"" for x in batch.column(k).cast(pa.binary())]
            scores, at = np.zeros(len(texts)), 0
            while at < len(texts):  # about a megabyte at a time
                end, size = at + 1, len(texts[at])
                while end < len(texts) and size < 500_000:
                    size += len(texts[end])
                    end += 1
                scores[at:end] = network.score(texts[at:end])
                at = end
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "score"])

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))


def _remainder(modulus: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % modulus


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document. A quarter of the ids is held out: their
    labels are never learned from, so they measure the score."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    network = fit_quality(docs, read_table(spark, folder, "labels").filter(_remainder(4) != 2))
    return quality_scores(docs, network).select(
        "doc_id",
        (_remainder(4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= PREDICT_FROM).cast("int").alias("predicted"),
    )


ship_by_value(__name__)
