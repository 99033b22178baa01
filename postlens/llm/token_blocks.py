"""Token ids stored as compressed bit or byte planes.

The ids of all documents, in ascending doc_id order, form one long sequence
that is cut into blocks of a fixed size. A block is transposed: its planes
hold the first byte (or bit) of every id, then the second, and so on. Ids
far below 2**32 leave the high planes empty and the middle ones repetitive,
and zstandard packs each plane on its own.

A table of blocks has one row per block. ``part`` and ``block`` number the
row, ``first`` and ``n_ids`` say which ids it holds, and ``documents`` lists
the pieces of documents in it; these columns are the chunk index and can be
read without the planes. Any block can be decoded alone, so a table is read
by as many tasks as it has blocks, and a lost task repeats only its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.llm.common import per_process, work_dir
from postlens.llm.packing import default_tokenizer
from postlens.llm.word_tokens import WordTokens
from postlens.sources.tables import read_table
from postlens.workers import ship_by_value

BLOCK_IDS = 65_536
END_ID = 2
LEVEL = 3
# Documents tokenized in one step.
STEP_ROWS = 2500


def to_planes(ids: np.ndarray, unit_bits: int = 8) -> list[bytes]:
    """Compressed planes of unsigned 32-bit ids: 4 of bytes or 32 of bits."""
    import zstandard

    if unit_bits not in (1, 8):
        raise ValueError(f"planes hold units of 1 or 8 bits, not {unit_bits}")
    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    if unit_bits == 1:
        planes = np.packbits(np.unpackbits(planes[:, None, :], axis=1, bitorder="little"), axis=2).reshape(32, -1)
    pack = zstandard.ZstdCompressor(level=LEVEL).compress
    return [pack(p.tobytes()) for p in planes]


def from_planes(planes: list[bytes], n_ids: int) -> np.ndarray:
    """The ids that ``to_planes`` was given."""
    import zstandard

    unpack = zstandard.ZstdDecompressor().decompress
    found = np.stack([np.frombuffer(unpack(p), np.uint8) for p in planes])
    if len(planes) == 32:
        bits = np.unpackbits(found, axis=1, count=n_ids).reshape(4, 8, n_ids)
        found = np.packbits(bits, axis=1, bitorder="little").reshape(4, n_ids)
    return np.ascontiguousarray(found.T).view("<u4").reshape(-1)


def _encoded(tokenizer_file: str, end_id: int, block_ids: int, unit_bits: int) -> Callable:
    def block_row(part: int, block: int, ids: np.ndarray, docs: pa.Table) -> pa.RecordBatch:
        """One block; ``docs`` (doc_id, start, n_tokens) are those that reach into it."""
        first = block * block_ids
        start, n = docs["start"].to_numpy(), docs["n_tokens"].to_numpy()
        at = np.maximum(first - start, 0)
        length = np.minimum(start + n, first + len(ids)) - (start + at)
        columns = [docs["doc_id"].combine_chunks(), pa.array(start), pa.array(n), pa.array(at), pa.array(length)]
        pieces = pa.StructArray.from_arrays(columns, ["doc_id", "start", "n_tokens", "at", "length"])
        return pa.RecordBatch.from_arrays(
            [
                pa.array([part], pa.int32()), pa.array([block], pa.int64()), pa.array([first], pa.int64()),
                pa.array([len(ids)], pa.int32()), pa.array([to_planes(ids, unit_bits)], pa.list_(pa.binary())),
                pa.ListArray.from_arrays(pa.array([0, len(pieces)], pa.int32()), pieces),
            ],
            ["part", "block", "first", "n_ids", "planes", "documents"],
        )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = per_process(("word tokens", tokenizer_file), lambda: WordTokens(tokenizer_file))
        part, block, seen = TaskContext.get().partitionId(), 0, 0
        ids, docs = np.zeros(0, "<u4"), None
        for batch in (b.slice(at, STEP_ROWS) for b in batches for at in range(0, b.num_rows, STEP_ROWS)):
            new, n = words.of(batch.column(1), end_id)
            rows = pa.table({"doc_id": batch.column(0), "start": seen + np.cumsum(n) - n, "n_tokens": n})
            docs = rows if docs is None else pa.concat_tables([docs, rows])
            ids, seen = np.concatenate([ids, new]), seen + len(new)
            done = 0
            while len(ids) - done >= block_ids:
                # Documents come in order, so those of a block are neighbours.
                start = docs["start"].to_numpy()
                upto = np.searchsorted(start, (block + 1) * block_ids)
                yield block_row(part, block, ids[done : done + block_ids], docs.slice(0, upto))
                done, block = done + block_ids, block + 1
                last = docs["start"][upto - 1].as_py() + docs["n_tokens"][upto - 1].as_py()
                docs = docs.slice(upto - 1 if last > block * block_ids else upto)
            ids = ids[done:]
        if len(ids):
            yield block_row(part, block, ids, docs)

    return encode


def write_token_blocks(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID,
    block_ids: int = BLOCK_IDS, unit_bits: int = 8,
) -> None:
    """Tokenizes ``docs`` (doc_id, text) and writes their ids to a new table
    of blocks in the folder ``path``.

    ``end_id`` follows every document; a null text counts as empty. A null
    doc_id comes first. Rows with one doc_id all stay, in an order fixed by
    their texts. An empty table gives a table without blocks.
    ``tokenizer_file`` must be readable by the workers.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    ordered = docs.select("doc_id", "text", F.xxhash64("text").alias("tie"))
    ordered = ordered.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    blocks = ordered.select("doc_id", "text").mapInArrow(
        _encoded(tokenizer_file, end_id, block_ids, unit_bits),
        "part int, block long, first long, n_ids int, planes array<binary>, "
        f"documents array<struct<doc_id: {kind}, start: long, n_tokens: long, at: long, length: long>>",
    )
    # The planes are compressed already.
    blocks.write.option("compression", "uncompressed").parquet(path)


def _decoded(whole: bool) -> Callable:
    """Documents that lie whole in a block, or the pieces of all others."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, first, n_ids, planes, docs = (batch.column(c).slice(row, 1) for c in range(5))
                docs = docs.flatten()
                doc_id, start, n, at, length = (docs.field(c) for c in range(5))
                keep = (length.to_numpy() == n.to_numpy()) == whole
                if not keep.any():
                    continue
                ids = from_planes(planes[0].as_py(), n_ids[0].as_py())
                begin = (start.to_numpy() + at.to_numpy() - first[0].as_py())[keep]
                end = begin + length.to_numpy()[keep]
                data = [ids[a:b].tobytes() for a, b in zip(begin.tolist(), end.tolist(), strict=True)]
                mask = pa.array(keep)
                yield pa.RecordBatch.from_arrays(
                    [
                        doc_id.filter(mask), pa.array([part[0].as_py()] * len(data), pa.int32()),
                        start.filter(mask), n.filter(mask), at.filter(mask), pa.array(data, pa.binary()),
                    ],
                    ["doc_id", "part", "start", "n_tokens", "at", "ids"],
                )

    return decode


def part_starts(blocks: DataFrame) -> DataFrame:
    """How many ids come before each part: a row per part, of which a table
    has as many as tasks wrote it."""
    sizes = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))


def read_token_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a table of blocks: doc_id, start (ids of all
    documents before it), n_tokens and ids (little-endian unsigned 32-bit).

    Documents inside one block come straight from it. Only the pieces of
    those that cross into another are shuffled and put together.
    """
    blocks = spark.read.parquet(path)
    kind = blocks.schema["documents"].dataType.elementType["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, part int, start long, n_tokens long, at long, ids binary"
    stored = blocks.select("part", "first", "n_ids", "planes", "documents")
    whole = stored.mapInArrow(_decoded(True), schema).drop("at")
    pieces = F.array_sort(F.collect_list(F.struct("at", "ids")))
    cut = (
        stored.mapInArrow(_decoded(False), schema)
        .groupBy("doc_id", "part", "start", "n_tokens")
        .agg(F.aggregate(pieces, F.lit(b""), lambda all_, p: F.concat(all_, p["ids"])).alias("ids"))
    )
    return whole.unionByName(cut).join(F.broadcast(part_starts(blocks)), "part").select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids"
    )


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token blocks and read back: where the ids of
    each begin, how many they are, and a checksum of them."""
    path = work_dir(spark, "token-blocks")
    write_token_blocks(read_table(spark, folder, "documents"), path, default_tokenizer())
    return read_token_documents(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


ship_by_value(__name__)
