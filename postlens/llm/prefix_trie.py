"""The prefix tree of many conversations, and what sharing prefixes saves.

Conversations that begin with the same turns share the nodes of those turns.
The tree is built by cutting sequences at half their depth, again and again,
and all parts of one height are handled in the same step:

1. Neighbouring blocks of turns are named in pairs, so blocks of 1, 2, 4, ...
   turns have names after as many steps as the depth has bits.
2. A sequence is cut at half depth. The prefix that ends there is named by
   its block; it is the root of a tree in the lower forest. In the next step
   the upper tree and the lower forest are cut at half their own height, until
   every prefix has a name.
3. Totals go the other way. Each step knows the totals within trees of one
   height and grafts those of the lower trees onto the nodes above them in
   the upper tree, which doubles the height.

Names are SHA-256 digests, so equal prefixes meet in a hash aggregate, and
neither the copies of a conversation nor the turns of a very long one are
gathered in one place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.common import stored
from postlens.workers import ship_by_value

# Turns with the same number and role are told apart by so much of their text,
# then by a digest, so that no whole text has to be sorted.
TIE_CHARS = 64


def _name(*parts: Column) -> Column:
    return F.unhex(F.sha2(F.concat(*parts), 256))


def numbered_turns(turns: DataFrame, *kept: str) -> DataFrame:
    """conv_id and ``place``, each turn's number from 0 in its conversation,
    with the ``kept`` columns.

    Turns go by ``turn``, null first, then by role and text; a null role or
    text counts as empty. Rows are sorted over the whole table and each task
    counts its own, so a conversation may be longer than a task can hold.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    order = ["conv_id", "turn", "__role", "__begin", "__digest"]
    rows = turns.select(
        "conv_id", "turn", *[F.col(c).alias(f"__kept_{c}") for c in kept], role.alias("__role"),
        F.substring(text, 1, TIE_CHARS).alias("__begin"), F.xxhash64(text).alias("__digest"),
    )
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = rows.select("conv_id", *[F.col(f"__kept_{c}") for c in kept], F.monotonically_increasing_id().alias("__row"))
    rows = stored(rows, "turns").withColumn("__part", F.shiftright("__row", 33))
    parts = rows.groupBy("conv_id", "__part").agg(F.min("__row").alias("__first"), F.count("*").alias("__n"))
    before = F.sum("__n").over(Window.partitionBy("conv_id").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("conv_id", "__part", (F.col("__first") - F.coalesce(before, F.lit(0))).alias("__zero"))
    return rows.join(parts, ["conv_id", "__part"]).select(
        "conv_id", (F.col("__row") - F.col("__zero")).alias("place"), *[F.col(f"__kept_{c}").alias(c) for c in kept]
    )


def _prefixes(sequences: DataFrame, conv_ids: DataFrame, longest: int) -> DataFrame:
    """conv_id, depth and name of every prefix, the empty one included, of
    ``sequences`` (conv_id, place, name)."""
    blocks = [sequences.select("conv_id", F.col("place").alias("block"), "name")]
    for _ in range(1, longest.bit_length()):
        halves = [F.max(F.when(F.col("block") % 2 == side, F.col("name"))).alias(f"half{side}") for side in (0, 1)]
        pairs = blocks[-1].groupBy("conv_id", F.shiftright("block", 1).alias("block")).agg(*halves)
        pairs = pairs.filter("half1 IS NOT NULL").select("conv_id", "block", _name(F.col("half0"), F.col("half1")).alias("name"))
        blocks.append(stored(pairs, "blocks"))
    # ``cut`` counts depth in blocks of the current height.
    found = conv_ids.select("conv_id", F.lit(0).cast("long").alias("cut"), F.lit(b"").alias("name"))
    for level in reversed(blocks):
        upper = level.select("conv_id", F.col("block").alias("from"), F.col("name").alias("block_name"))
        found = found.select("conv_id", (2 * F.col("cut")).alias("from"), "name").join(upper, ["conv_id", "from"], "left")
        below = F.struct((F.col("from") + 1).alias("cut"), _name(F.col("name"), F.col("block_name")).alias("name"))
        ends = F.array(F.struct(F.col("from").alias("cut"), "name"), F.when(F.col("block_name").isNotNull(), below))
        found = found.select("conv_id", F.explode(ends).alias("end")).filter("end IS NOT NULL").select("conv_id", "end.*")
    return found.withColumnRenamed("cut", "depth")


def conversation_trie(turns: DataFrame, conv_ids: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the prefix tree of ``turns`` (conv_id, turn, role, text),
    and the node at which each conversation ends.

    Nodes: name; conv_id, the smallest of the conversations that begin with
    the node's turns; depth, its number of turns; parent_conv_id, its parent's
    conv_id (null for the root); n_convs; n_children; and over its subtree,
    itself included, n_leaves and saved_chars, the characters of turns that
    need not be stored or computed again for a second conversation.
    Ends: conv_id and the name of its last node.

    ``conv_ids`` may name conversations that have no turns; they end at the
    root. Rows without a conv_id are left out. Turns are ordered as in
    ``numbered_turns``; repeated rows are turns of their own. An empty table
    has no nodes.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    name = _name(F.encode(F.concat_ws(":", F.length(role).cast("string"), role, text), "UTF-8"))
    named = turns.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", "role", "text", name.alias("name"), F.length(text).cast("long").alias("n_chars")
    )
    sequences = stored(numbered_turns(named, "name", "n_chars"), "sequences")
    everyone = sequences.select("conv_id")
    if conv_ids is not None:
        everyone = everyone.unionByName(conv_ids.select("conv_id").filter("conv_id IS NOT NULL"))
    longest = (sequences.agg(F.max("place")).first()[0] or 0) + 1
    paths = stored(_prefixes(sequences, everyone.distinct(), longest), "paths")

    nodes = paths.groupBy("name", "depth").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    last = sequences.select("conv_id", (F.col("place") + 1).alias("depth"), "n_chars")
    above = paths.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("name").alias("parent"))
    nodes = stored(nodes.join(last, ["conv_id", "depth"], "left").join(above, ["conv_id", "depth"], "left"), "nodes")
    children = nodes.groupBy(F.col("parent").alias("name")).agg(F.count("*").alias("n_children")).filter("name IS NOT NULL")
    nodes = nodes.join(children, "name", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))

    own = nodes.select(
        "name", "conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.coalesce("n_chars", F.lit(0))).alias("saved_chars"),
    )
    totals = _grafted(stored(own, "own-totals"), paths, longest)
    parents = nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(totals, "name").join(parents, "parent", "left").select(
        "name", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"
    )
    return nodes, paths.groupBy("conv_id").agg(F.max_by("name", "depth").alias("name"))


def _grafted(own: DataFrame, paths: DataFrame, longest: int) -> DataFrame:
    """name with n_leaves and saved_chars summed over each node's subtree."""
    sums = [F.sum(c).alias(c) for c in ("n_leaves", "saved_chars")]
    parts = [own]
    for bit in range(longest.bit_length()):
        # Trees of height 2**bit whose roots lie at odd multiples of it hang
        # below the upper trees that begin as far above.
        tree = F.shiftright("depth", bit)
        at_root = (tree % 2 == 1) & (F.shiftleft(tree, bit) == F.col("depth"))
        roots = reduce(DataFrame.unionByName, [p.filter(at_root) for p in parts])
        roots = roots.groupBy("name", "conv_id", "depth").agg(*sums).select("conv_id", (tree - 1).alias("tree"), *[c for c in ("n_leaves", "saved_chars")])
        nodes_above = paths.select("conv_id", tree.alias("tree"), "name", "depth")
        grafts = roots.join(nodes_above, ["conv_id", "tree"]).groupBy("name", "depth").agg(*sums)
        owners = own.select("name", "conv_id")
        parts.append(stored(grafts.join(owners, "name"), "grafts"))
    return reduce(DataFrame.unionByName, parts).groupBy("name").agg(*sums)


def digest_of_ids(ends: DataFrame) -> DataFrame:
    """For each name in ``ends`` (name, conv_id), the SHA-256 digest of its
    conv_ids in ascending order, joined by commas, as hexadecimal text.

    Ids are hashed as they stream past, so a name may have any number."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, state = None, None
        for batch in batches:
            names, ids = batch.column(0).dictionary_encode(), batch.column(1).to_pylist()
            codes = names.indices.to_numpy()
            cuts = [0, *((codes[1:] != codes[:-1]).nonzero()[0] + 1).tolist(), len(ids)]
            done = []
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if a == b:
                    continue
                here, text = names.dictionary[int(codes[a])].as_py(), ",".join(map(str, ids[a:b])).encode()
                if here == name:
                    state.update(b"," + text)
                    continue
                if state:
                    done.append((name, state.hexdigest()))
                name, state = here, hashlib.sha256(text)
            yield pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], t) for k, t in enumerate(kinds)], columns)
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip((name, state.hexdigest()), kinds, strict=True)], columns)

    columns, kinds = ["name", "ids_sha256"], [pa.binary(), pa.string()]
    rows = ends.select("name", "conv_id").repartition("name").sortWithinPartitions("name", "conv_id")
    return rows.mapInArrow(digest, "name binary, ids_sha256 string")


ship_by_value(__name__)
