"""Pack documents into token sequences of a fixed length, best fit first.

Documents are tokenized once and cut into pieces of at most one sequence.
Packing works on piece lengths alone, in three steps:

1. Pieces are dealt by hash into groups of a bounded size, so that every
   group sees the same mix of lengths, and each group is packed on its own
   by best fit, longest piece first.
2. Full bins, and bins for which no partner can exist, are final. The few
   that others could still fill travel on as items.
3. Groups merge in a tree, ``fan_in`` at a time. Each round packs the
   remaining bins, again by best fit, until one group is left.

After best fit a group has at most one bin that is half full or less, and a
merge of two bins always takes one of those. So ``fan_in`` groups merge at most
``fan_in`` times, and keeping ``fan_in`` bins of each fill loses nothing:
a task of the tree holds at most ``capacity * fan_in**2`` rows at any size
of the input.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.llm.common import ROW, numbered, per_process, stored
from postlens.llm.word_tokens import WordTokens
from postlens.operators.joins import bounded_broadcast
from postlens.sources.tables import read_table
from postlens.workers import ship_by_value

SEQUENCE_TOKENS = 2048
END_ID = 0
# Pieces packed together by one task.
GROUP_PIECES = 100_000
FAN_IN = 32
# Places of pieces shipped whole to every task; more of them are joined by shuffle.
MAX_BROADCAST_PLACES = 2_000_000
# Documents tokenized in one step.
STEP_ROWS = 2500


def token_pieces(
    docs: DataFrame, tokenizer_file: str, max_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """Every document's token ids, ended by ``end_id`` and cut into pieces.

    Returns doc_id, piece (from 0), start (ids before it), length, and ids:
    little-endian unsigned 32-bit. Only documents longer than ``max_tokens``
    are cut. A null text counts as empty: one piece that holds ``end_id``.
    Repeated rows give repeated pieces. ``tokenizer_file`` must be readable
    by the workers.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = per_process(("word tokens", tokenizer_file), lambda: WordTokens(tokenizer_file))
        for batch in batches:
            for at in range(0, batch.num_rows, STEP_ROWS):
                part = batch.slice(at, STEP_ROWS)
                doc, piece, start, length, ids = [], [], [], [], []
                found, counts = words.of(part.column(1), end_id)
                found, begin = found.tobytes(), 0
                for i, n in zip(part.column(0).to_pylist(), counts.tolist(), strict=True):
                    for k, s in enumerate(range(0, n, max_tokens)):
                        ids.append(found[4 * (begin + s) : 4 * (begin + min(s + max_tokens, n))])
                        doc.append(i)
                        piece.append(k)
                        start.append(s)
                        length.append(len(ids[-1]) // 4)
                    begin += n
                columns = [
                    pa.array(doc, part.schema.types[0]), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()), pa.array(ids, pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids binary"
    )


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of each item, by best fit, longest item first.

    One bit of ``free`` for each amount of room says whether such a bin
    exists, so an item finds the tightest one without a search.
    """
    which, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    rooms: list[list[int]] = [[] for _ in range(capacity + 1)]
    free, bins = 0, 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        if need > capacity:
            raise ValueError(f"an item of {need} does not fit into {capacity}")
        if fitting := free >> need:
            room = need + (fitting & -fitting).bit_length() - 1
            b = rooms[room].pop()
            if not rooms[room]:
                free ^= 1 << room
        else:
            b, room, bins = bins, capacity, bins + 1
        which[i], offset[i] = b, capacity - room
        if left := room - need:
            rooms[left].append(b)
            free |= 1 << left
    return which, offset


def _travels(fill: np.ndarray, capacity: int, fan_in: int) -> np.ndarray:
    """Which bins go on to the next round: not full, ``fan_in`` of each fill."""
    order = np.argsort(fill, kind="stable")
    first = np.searchsorted(fill[order], fill[order], side="left")
    goes = np.zeros(len(fill), bool)
    goes[order] = np.arange(len(fill)) - first < fan_in
    return goes & (fill < capacity)


def _pack_group(capacity: int, fan_in: int):
    """Packs the pieces of one group; a bin's first piece carries its fill."""

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        lengths = table["length"].to_numpy()
        which, offset = best_fit(lengths, capacity)
        fill = np.bincount(which, weights=lengths).astype(np.int64)
        goes = _travels(fill, capacity, fan_in)
        _, first = np.unique(which, return_index=True)
        travels = np.zeros(len(which), bool)
        travels[first] = goes
        number = (table["group"].to_numpy().astype(np.int64) << 32) + which
        for name, values in (("sequence_id", number), ("offset", offset), ("fill", fill[which]), ("travels", travels)):
            table = table.append_column(name, pa.array(values))
        return table.drop_columns(["group"])

    return pack


def _merge_group(capacity: int, fan_in: int):
    """Packs bins as items; those put together take the first one's number."""

    def merge(table: pa.Table) -> pa.Table:
        table = table.sort_by([("fill", "descending"), ("sequence_id", "ascending")])
        fills, number = table["fill"].to_numpy(), table["sequence_id"].to_numpy()
        which, offset = best_fit(fills, capacity)
        _, first = np.unique(which, return_index=True)
        fill = np.bincount(which, weights=fills).astype(np.int64)
        travels = np.zeros(len(which), bool)
        travels[first] = _travels(fill, capacity, fan_in)
        return pa.table({
            "sequence_id": number, "into": number[first][which], "shift": offset,
            "fill": fill[which], "travels": travels, "node": table["node"],
        })

    return merge


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    group_pieces: int = GROUP_PIECES,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """``pieces`` (doc_id, piece, length and any other columns) with the
    sequence_id and the offset at which each one lies, gapless from 0.

    Columns named sequence_id, offset, fill, travels or group are replaced.
    No row is dropped; an empty table gives an empty result. A length above
    ``capacity`` is an error.
    """
    pieces = stored(pieces.drop("sequence_id", "offset", "fill", "travels", "group"), "pieces")
    groups = -(-pieces.count() // group_pieces) or 1
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).cast("int"))
    schema = T.StructType(pieces.schema.fields[:])
    for name, kind in (("sequence_id", "long"), ("offset", "long"), ("fill", "long"), ("travels", "boolean")):
        schema = schema.add(name, kind)
    packed = stored(dealt.groupBy("group").applyInArrow(_pack_group(capacity, fan_in), schema), "packed")

    moved = None
    left = packed.filter("travels").select(
        "sequence_id", "fill", F.shiftright("sequence_id", 32).cast("int").alias("node")
    )
    while groups > 1:
        groups = -(-groups // fan_in)
        left = left.withColumn("node", F.floor(F.col("node") / fan_in).cast("int"))
        merged = stored(
            left.groupBy("node").applyInArrow(
                _merge_group(capacity, fan_in),
                "sequence_id long, into long, shift long, fill long, travels boolean, node int",
            ),
            "merged",
        )
        step = merged.filter("sequence_id != into").select("sequence_id", "into", "shift")
        if moved is None:
            moved = step
        else:
            again = step.select(F.col("sequence_id").alias("into"), F.col("into").alias("last"), F.col("shift").alias("more"))
            moved = moved.join(again, "into", "left").select(
                "sequence_id", F.coalesce("last", "into").alias("into"), (F.col("shift") + F.coalesce("more", F.lit(0))).alias("shift")
            ).unionByName(step)
        left = merged.filter("travels").select("sequence_id", "fill", "node")
    if moved is None:
        return packed.drop("fill", "travels")
    return packed.join(moved, "sequence_id", "left").select(
        *[F.col(f"`{c}`") for c in pieces.columns],
        F.coalesce("into", "sequence_id").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )


def packed_sequences(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """What ``pack_pieces`` gives, for pieces that carry their ids: only row
    numbers and lengths are packed, so no task holds a group's ids."""
    rows = numbered(pieces.drop("sequence_id", "offset"), "token-pieces")
    bare = rows.select(F.col(ROW).alias("doc_id"), F.lit(0).alias("piece"), "length")
    places = stored(pack_pieces(bare, capacity).select(F.col("doc_id").alias(ROW), "sequence_id", "offset"), "places")
    return rows.join(bounded_broadcast(places, MAX_BROADCAST_PLACES), ROW).drop(ROW)


def default_tokenizer() -> str:
    """The word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens: where each piece
    lies, and a checksum of its ids."""
    pieces = token_pieces(read_table(spark, folder, "documents"), default_tokenizer())
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(pieces).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


ship_by_value(__name__)
