"""Exact similarity join on word shingles through a token-group matrix.

Two documents link when the Jaccard similarity of their shingle sets reaches
a threshold. The join finds every connected class of linked documents without
comparing all pairs:

1. Documents with equal sets share one representative.
2. Each set gives tokens such that two sets that link share at least one. From
   80 % on, a token stands for all shingles of a set that fall into one
   part of the hash range (``part_tokens``). Below that, the tokens are
   single shingles: each set is ordered rare shingles first, and its leading
   part is kept.
3. Representatives are partitioned into groups of similar documents: each
   joins one leader among those it shares a token with. Where tokens are single
   shingles, one that has few of them in common with its leader stays alone,
   unless they are so widespread that this would take more comparisons.
4. Inside a group, documents are compared with the leader alone. What they
   add to its set and leave out bounds how much any two of them can overlap,
   so only those that share telling edits are compared (``edits_to_leader``).
5. The token-group matrix holds which groups have a token in one of their
   members. A document is compared with another group's members only for a
   token that both hold, and the largest group of a token never opens the others.
   How many leading shingles two documents share bounds their similarity, which
   settles most of these pairs before any whole set is moved.

All of this only affects speed: every pair that can reach the threshold is
verified on whole sets of 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.llm.common import ROW, components, most_frequent, numbered, passing_tables, stored
from postlens.operators.joins import bounded_broadcast
from postlens.sources.tables import read_table
from postlens.workers import ship_by_value

# Shingles known to be frequent, which go last in the order of every set.
MAX_FREQUENT = 200_000
MAX_BROADCAST_IDS = 2_000_000
# From this similarity on, sets are matched by whole parts.
PARTS_FROM = 80
# From this one on, parts hold so many shingles that frequent ones needn't be left out.
LARGE_PARTS_FROM = 88
# A document follows a leader that has one in so many of its leading shingles.
CLOSE = 4
# One that is surely less similar to its leader than so many per cent stays alone.
UNLIKE = 40
# Bytes of text hashed at a time.
BLOCK_BYTES = 2_000_000
# Words longer than this are hashed one by one.
LONG_WORD = 64
MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9))
BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
FIRST_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * MIX[0]
    return (values ^ (values >> np.uint64(29))) * MIX[1]


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of ``text`` starts, and its 64-bit hash, A-Z taken as
    a-z. Words lie between blanks and line breaks; all of them are hashed
    together, eight bytes at a time."""
    text = text.lower()
    inside = np.concatenate([[False], ~BLANK[np.frombuffer(text, np.uint8)], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    eights = np.ndarray(len(text) + 1, "<u8", text + bytes(8), strides=(1,))
    hashes = _mixed(lengths.astype(np.uint64))
    for at in range(0, min(LONG_WORD, lengths.max(initial=0)), 8):
        some = np.flatnonzero(lengths > at)
        taken = eights[starts[some] + at] & FIRST_BYTES[np.minimum(lengths[some] - at, 8)]
        hashes[some] = _mixed(hashes[some] ^ taken)
    for k in np.flatnonzero(lengths > LONG_WORD):
        hashes[k] = xxhash.xxh3_64_intdigest(text[starts[k] : starts[k] + lengths[k]])
    return starts, hashes


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """For each text, the sorted distinct hashes of every run of ``width``
    words. Fewer words give the whole sequence as one shingle, no words an
    empty set."""
    starts, words = word_hashes(b"\n".join(texts))
    ends = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]))
    begins = np.concatenate([[0], ends[:-1]])
    mixed = np.full(max(0, len(words) - width + 1), width, np.uint64)
    for k in range(width):
        mixed = _mixed(mixed ^ words[k : k + len(mixed)])
    sets = []
    for begin, end in zip(begins.tolist(), ends.tolist()):
        if end - begin >= width:
            sets.append(np.unique(mixed[begin : end - width + 1]))
        elif end > begin:
            sets.append(np.array([xxhash.xxh3_64_intdigest(words[begin:end].tobytes())], np.uint64))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets


def _sets(batch: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    held, size = [], 0
    for text in batch.column(1).cast(pa.binary()):
        held.append(text.as_py() or b"")
        size += len(held[-1])
        if size > BLOCK_BYTES:
            yield from shingle_sets(held, width)
            held, size = [], 0
    if held:
        yield from shingle_sets(held, width)


def part_tokens(found: np.ndarray, percent: int, rank: np.ndarray | None = None) -> np.ndarray:
    """Tokens of which two different sets that link share at least one.

    Linked sets of at most ``most`` shingles and its 100/percent-fold differ
    in no more than ``differ`` shingles. So if the hash range is cut into more
    parts than that, they agree on whole parts; each part that isn't empty
    gives a token. Sets with so many empty parts that these might be all they
    agree on also give their leading shingles. Sizes fall into classes that
    grow by 100/percent; a set gives tokens for its own class and the one below.

    ``rank`` is above zero for shingles that are frequent everywhere. Parts leave
    them out, so a common phrase alone is no token; what remains of two
    sets differs in no more shingles than the sets do.
    """
    rare = found if rank is None else found[rank == 0]
    least = [0, 1]
    while least[-1] <= len(found):
        least.append(100 * least[-1] // percent + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(rare, dtype=np.uint64)])
    tokens = [np.empty(0, np.uint64)]
    for most in {least[-1] - 1, least[-2] - 1}:
        differ = most * (100 - percent) // percent
        if differ < 1:
            continue
        spare = 1 + differ // 16
        parts = differ + 1 + spare
        cuts = np.arange(1, parts, dtype=np.uint64) * np.uint64(2**64 // parts)
        edges = np.concatenate([[0], np.searchsorted(rare, cuts), [len(rare)]])
        filled = np.flatnonzero(edges[1:] > edges[:-1])
        names = _mixed(filled.astype(np.uint64) + np.uint64(most << 32))
        tokens.append(_mixed((sums[edges[filled + 1]] - sums[edges[filled]]) ^ names))
        if parts - len(filled) > spare:
            tokens.append(_mixed(leading_shingles(found, percent, rank) + np.uint64(most)))
    return np.concatenate(tokens)


def parities(found: np.ndarray) -> np.ndarray:
    """512 bits: whether each part of the hash range holds an odd number of shingles.
    Two sets differ in at least as many shingles as these bits do."""
    return np.packbits(np.bincount((found >> np.uint64(55)).astype(np.int64), minlength=512) & 1).view(np.int64)


def _may_link(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """``pairs`` (a, b) with a column ``can``: false if their parities rule out a link."""
    both = pairs.join(sketches.toDF("a", "m", "x"), "a").join(sketches.toDF("b", "n", "y"), "b")
    differ = F.aggregate(F.zip_with("x", "y", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, bits: total + bits)
    return both.select("a", "b", (differ * (100 + percent) <= (F.col("m") + F.col("n")) * (100 - percent)).alias("can"))


def leading_shingles(found: np.ndarray, percent: int, rank: np.ndarray | None = None) -> np.ndarray:
    """The first shingles of a set, of which two sets that link share one.
    Those with a higher ``rank`` come later."""
    ordered = found if rank is None else found[np.argsort(rank, kind="stable")]
    return ordered[: len(found) * (100 - percent) // 100 + 1]


def frequent_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """Shingles found in many documents, the rarest of them first.

    Each task counts its documents' shingles a few million at a time and
    passes on those it meets repeatedly; Spark adds up the counts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repeated() -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            many = counts >= 4
            return pa.RecordBatch.from_arrays([pa.array(values[many].view(np.int64)), pa.array(counts[many])], ["shingle", "n"])

        held, size = [], 0
        for batch in batches:
            for found in _sets(batch, width):
                held.append(found)
                size += len(found)
                if size > 3_000_000:
                    yield repeated()
                    held, size = [], 0
        if held:
            yield repeated()

    counted = docs.select("doc_id", "text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = most_frequent(stored(counted.filter("n >= 16"), "frequent"), MAX_FREQUENT).toPandas().sort_values(["n", "shingle"])
    return top["shingle"].to_numpy(np.int64).view(np.uint64)


def shingle_keys(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, key (equal for equal sets, null for empty ones),
    tokens, of which a different set that links must share one, and odd, see ``parities``."""
    by_parts = percent >= PARTS_FROM
    frequent = np.empty(0, np.uint64) if percent >= LARGE_PARTS_FROM else frequent_shingles(docs, width)
    order = np.argsort(frequent)
    known = frequent[order]
    kind = docs.schema["doc_id"].dataType.simpleString()

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, key, tokens, odd = [], [], [], []
            for found in _sets(batch, width):
                sizes.append(len(found))
                odd.append(parities(found))
                key.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                rank = None
                if len(known) and len(found):
                    at = np.minimum(np.searchsorted(known, found), len(known) - 1)
                    rank = np.where(known[at] == found, order[at] + 1, 0)
                tokens.append((part_tokens if by_parts else leading_shingles)(found, percent, rank).view(np.int64))
            columns = [pa.array(sizes, pa.int64()), pa.array(key, pa.binary()), pa.array(tokens, pa.list_(pa.int64())), pa.array(odd, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_shingles", "key", "tokens", "odd"])

    return docs.select("doc_id", "text").mapInArrow(keys, f"doc_id {kind}, n_shingles long, key binary, tokens array<long>, odd array<long>")


def whole_sets(docs: DataFrame, width: int) -> DataFrame:
    """id and shingles, the sorted set of 64-bit shingles, once for each doc_id."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([s.view(np.int64) for s in _sets(batch, width)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["id", "shingles"])

    return docs.select("doc_id", "text").dropDuplicates(["doc_id"]).mapInArrow(sets, f"id {kind}, shingles array<long>")


def edits_to_leader(pairs: DataFrame, percent: int) -> DataFrame:
    """How each document's set (``own``) differs from its leader's (``led``).

    Returns id, leader, n (size of the set), linked (whether the two link), beyond
    (by how much they miss a link, see below) and edits: the shingles that only
    one of both has, the document's own (``n_added``) first.
    ``probe`` and ``held`` tell how many leading edits two followers x and y
    of one leader must be compared by, if x does not link with the leader.

    With r = (100 - percent) / (100 + percent), sets link when they differ in
    at most r times their summed sizes. Let x have a edits and y have b. They
    differ in a + b less twice the edits they share, and y has at most b
    shingles more than the leader. So with s = a - r * (sizes of x and the leader),
    which is above zero exactly if x and the leader don't link, x and y link
    only if they share (s + (1 - r) * b) / 2 edits or more. That is at least
    s / (1 + r), as b is no less than that. Two sets that share k
    members share one among the first (size - k + 1) of each. ``beyond`` is
    s * (100 + percent), from which ``telling_edits`` finds more for greater b.
    """
    size, leads = F.size("own"), F.size("led")
    apart = F.size("added") + F.size("removed")
    beyond = apart * (100 + percent) - (size + leads) * (100 - percent)
    return pairs.withColumns({"added": F.array_except("own", "led"), "removed": F.array_except("led", "own")}).select(
        "id", "leader", size.alias("n"), (beyond <= 0).alias("linked"), beyond.alias("beyond"),
        (apart + 1 - F.greatest(F.lit(1), F.ceil(beyond / 200))).cast("int").alias("probe"),
        (apart + 1 - F.greatest(F.lit(1), F.ceil(apart * percent / (100 + percent)))).cast("int").alias("held"),
        F.size("added").alias("n_added"), F.concat("added", "removed").alias("edits"),
    )


def _bits(number: Column) -> Column:
    return F.length(F.bin(number.cast("long")))


def telling_edits(edits: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """The edits by which followers of one leader find each other, if the first of
    them doesn't link with it: two tables of id, leader, bits, missed and edit, with
    what ``found_by_edits`` needs.

    The more edits the second one has, the more must be shared and the fewer
    need to be looked up. So the first gives a list for each length that the second
    one's number of edits can have in ``bits``.

    Many followers leave out the same shingles of the leader, so these edits come
    last. They alone tell of a pair only if all that it shares is among them, which
    takes more of them the further the first one is from a link with the leader. The second
    gives a list of them for each length of that distance, ``missed`` (0: an edit that adds).
    Lists that no other follower looks up are left out."""
    several = edits.groupBy("leader").agg(F.count("*").alias("followers"), F.bool_and("linked").alias("all"))
    several = several.filter("followers > 1 and not all").select("leader")
    edits = edits.join(bounded_broadcast(several, MAX_BROADCAST_IDS), "leader", "left_semi")
    apart, removed = F.size("edits"), F.size("edits") - F.col("n_added")
    shared = lambda beyond, other: F.ceil((beyond + 2 * percent * other) / (2 * (100 + percent)))
    least = lambda bits: F.pow(F.lit(2), F.col(bits) - 1)
    needs = (apart * (100 + percent) - F.col("n") * (100 - percent)).alias("needs")
    listed = lambda first, taken: ["id", "leader", "bits", "missed", needs, (apart - taken).alias("rest"), F.slice("edits", first + 1, F.greatest(F.lit(0), taken - first)).alias("edit")]
    key = ["leader", "bits", "missed"]
    met = lambda lists, others: lists.join(bounded_broadcast(others.filter("size(edit) > 0").select(key).distinct(), MAX_BROADCAST_IDS), key, "left_semi")
    each = lambda lists: lists.select("id", *key, "needs", "rest", F.explode("edit").alias("edit"))

    # No more can be shared than either has.
    reach = F.sequence(_bits(F.ceil(F.col("beyond") / 200)), _bits(F.ceil(apart * (100 + percent) / percent)))
    probe = F.greatest(F.lit(0), F.least("probe", apart + 1 - shared(F.col("beyond"), least("bits")))).cast("int")
    x = edits.filter("not linked").withColumn("bits", F.explode(reach))
    x = x.withColumn("missed", F.explode(F.array(F.lit(0), _bits(F.col("beyond")))))
    x = x.select(*listed(F.when(F.col("missed") == 0, 0).otherwise(F.col("n_added")), F.when(F.col("missed") == 0, F.least(probe, "n_added")).otherwise(probe)))

    room = 2 * (100 + percent) * removed - 2 * percent * apart
    y = edits.withColumn("bits", _bits(apart)).withColumn("missed", F.explode(F.sequence(F.lit(0), _bits(F.greatest(F.lit(0), room)))))
    held = (apart + 1 - shared(least("missed"), apart)).cast("int")
    y = y.select(*listed(F.when(F.col("missed") == 0, 0).otherwise(F.col("n_added")), F.when(F.col("missed") == 0, F.least("held", "n_added")).otherwise(held)))
    y = met(y, x)
    return each(met(x, y)), each(y)


def found_by_edits(x: DataFrame, y: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of followers that can link, judging by the listed edits they share.

    Those they share beyond the lists that end first are in their rest. Sets link
    when twice the shared edits, times (100 + percent), reach what both need."""
    met = x.alias("x").join(y.alias("y"), F.expr("x.leader = y.leader and x.bits = y.bits and x.missed = y.missed and x.edit = y.edit and x.id != y.id"))
    met = met.groupBy("x.id", "y.id", "x.needs", "y.needs").agg(F.min("x.rest"), F.min("y.rest"), F.count("*")).toDF("x", "y", "m", "n", "p", "q", "shared")
    can = (F.col("shared") + F.greatest("p", "q")) * (2 * (100 + percent)) >= F.col("m") + F.col("n")
    return met.filter(can).select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def _of(sets: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``sets`` with these ids, so that no others are moved."""
    return sets.join(bounded_broadcast(ids, MAX_BROADCAST_IDS), "id", "left_semi")


def _linked(pairs: DataFrame, sets: DataFrame, differ: Column, percent: int) -> DataFrame:
    """Of the pairs (a, b), those whose sets are similar enough. ``sets`` has id
    and a struct that ``differ`` compares as x and y; its n is the set's size."""
    pairs = stored(pairs, "pairs")
    sets = _of(sets, pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    both = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
    return both.filter(differ * (100 + percent) <= (F.col("x.n") + F.col("y.n")) * (100 - percent)).select("a", "b")


def leading(size: Column, percent: int) -> Column:
    """How many shingles of a set are in its leading part."""
    return F.floor(size * (100 - percent) / 100) + 1


def enough_shared(shared: Column, m: Column, n: Column, percent: int) -> Column:
    """Whether sets of ``m`` and ``n`` shingles whose leading parts have ``shared``
    ones in common can link.

    Take the set whose leading part ends first in the common order. What it
    shares with the other one lies in both leading parts or in its own rest. So
    the overlap is at most ``shared`` and the greater of both rests, and sets
    link when it reaches percent / (100 + percent) of their summed sizes."""
    rest = F.greatest(m - leading(m, percent), n - leading(n, percent))
    return (shared + rest) * (100 + percent) >= (m + n) * percent


def similar_classes(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id: the smallest doc_id reachable
    from the document by links of at least ``percent`` similarity.

    Documents without words, null texts included, link with nothing. Every
    row of ``docs`` gives one row; a row without doc_id has no component.
    Rows that repeat a doc_id should repeat its text. Other columns are
    ignored.
    """
    docs = docs.select("doc_id", "text")
    keyed = stored(shingle_keys(docs, width, percent), "keys")
    same = keyed.filter("key is not null and doc_id is not null").groupBy("key").agg(F.min("doc_id").alias("first"))
    same = stored(same, "same")
    by_parts = percent >= PARTS_FROM
    firsts = keyed.select("doc_id", "n_shingles", "tokens").join(bounded_broadcast(same.select(F.col("first").alias("doc_id")), MAX_BROADCAST_IDS), "doc_id", "left_semi")
    if not firsts.groupBy("doc_id").count().filter("count > 1").isEmpty():  # Tokens are only moved if they must be.
        firsts = firsts.dropDuplicates(["doc_id"])
    postings = firsts.select(F.col("doc_id").alias("id"), F.col("n_shingles").cast("int").alias("n"), F.explode("tokens").alias("token"))

    # Most tokens occur once. They are moved once, to be counted, and go no further.
    shared = stored(postings.withColumn("found", F.count("*").over(Window.partitionBy("token"))).filter("found > 1"), "shared")
    # The least changed of many versions has the most tokens in common with others.
    common = shared.groupBy("id").agg(F.struct(F.sum("found").alias("common"), "id").alias("rank"))
    leaders = shared.select("id", "token").join(common, "id").groupBy("token").agg(F.max("rank").alias("rank"))
    agreed = shared.select("id", "n", "token", "found").join(leaders, "token").groupBy("id", "n", "rank").agg(F.count("*").alias("agreed"), F.sum("found").alias("others"))
    if by_parts:
        sketches = _of(keyed.select(F.col("doc_id").alias("id"), "n_shingles", "odd"), shared.select("id").distinct()).dropDuplicates(["id"])
        sketches = stored(sketches, "sketches")
        groups = _may_link(agreed.groupBy(F.col("id").alias("a")).agg(F.max("rank")["id"].alias("b")), sketches, UNLIKE)
        groups = groups.select(F.col("a").alias("id"), F.when(F.col("can"), F.col("b")).otherwise(F.col("a")).alias("leader"))
    else:
        most = agreed.groupBy("id", "n").agg(F.max(F.struct("agreed", "rank", "others")).alias("most"))
        # A follower gives a row per edit, one that stays alone a row per other holder of its tokens.
        close = (F.col("most.agreed") * CLOSE >= leading(F.col("n"), percent)) | (F.col("most.others") > F.col("n"))
        groups = most.select("id", F.when(close, F.col("most.rank.id")).otherwise(F.col("id")).alias("leader"))
    groups = stored(groups, "groups")

    # Documents of different groups, where the matrix has a token in both.
    member = shared.select("id", "n", "token").join(groups, "id")
    matrix = member.groupBy("token", "leader").agg(F.count("*").alias("members"))
    several = matrix.groupBy("token").agg(F.count("*").alias("groups"), F.max(F.struct("members", "leader"))["leader"].alias("largest"))
    opened = stored(member.join(several.filter("groups > 1").drop("groups"), "token"), "opened")
    # Each token that two documents share gives one row.
    once = "x.token = y.token and x.leader != y.leader and (y.leader = y.largest or x.id < y.id)"
    met = opened.filter("leader != largest").alias("x").join(opened.alias("y"), F.expr(once))
    met = met.groupBy(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).agg(
        F.count("*").alias("shared"), F.any_value(F.col("x.n")).alias("m"), F.any_value(F.col("y.n")).alias("n")
    )
    sizes_close = F.least("m", "n") * 100 >= F.greatest("m", "n") * percent
    met = met.filter(sizes_close if by_parts else sizes_close & enough_shared(F.col("shared"), F.col("m"), F.col("n"), percent))
    met = met.select("a", "b")
    met = stored(_may_link(met, sketches, percent).filter("can").drop("can") if by_parts else met, "met")

    # Only the sets that are compared.
    led = groups.filter("id != leader")
    ids = led.select(F.explode(F.array("id", "leader")).alias("doc_id")).unionByName(met.select(F.explode(F.array("a", "b")).alias("doc_id")))
    ids = bounded_broadcast(ids.distinct(), MAX_BROADCAST_IDS)
    sets = stored(whole_sets(docs.join(ids, "doc_id", "left_semi"), width), "sets")

    # Followers of one leader, compared by how they differ from it.
    led = led.join(sets.withColumnRenamed("shingles", "own"), "id")
    leads = _of(sets, led.select(F.col("leader").alias("id")).distinct()).toDF("leader", "led")
    edits = stored(edits_to_leader(led.join(leads, "leader"), percent), "edits")
    links = edits.filter("linked").select(F.col("id").alias("a"), F.col("leader").alias("b"))
    near = found_by_edits(*telling_edits(edits, percent), percent)
    apart = lambda name: F.size(f"x.{name}") + F.size(f"y.{name}") - 2 * F.size(F.array_intersect(f"x.{name}", f"y.{name}"))
    within = _linked(near, edits.select("id", F.struct("n", "edits")), apart("edits"), percent)

    across = _linked(met, sets.select("id", F.struct(F.size("shingles").alias("n"), "shingles")), apart("shingles"), percent)

    classes = stored(components(links.unionByName(within).unionByName(across)), "classes")
    own = same.join(classes.withColumnRenamed("node", "first"), "first", "left").select("key", F.coalesce("component", "first").alias("component"))
    return keyed.select("doc_id", "n_shingles", "key").join(own, "key", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def one_of_each_class(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without the documents that belong to another one's class:
    the smallest doc_id of each class stays, and repeated rows once.

    Texts are compared row by row, so different texts stay even if they share
    a doc_id or have none. A row without doc_id only stands for its class if
    no other row has one. Of rows without words, one stays for each doc_id,
    and all that have no doc_id.
    """
    rows = numbered(docs, "rows")
    with passing_tables(docs.sparkSession):
        classes = similar_classes(rows.select(F.col(ROW).alias("doc_id"), "text"), width, percent)
        members = classes.withColumnRenamed("doc_id", ROW).join(rows.select(ROW, "doc_id"), ROW)
        wordless = (F.col("n_shingles") == 0) & F.col("doc_id").isNotNull()
        first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW))[ROW]
        kept = members.groupBy(
            F.when(~wordless, F.col("component_id")).alias("class"), F.when(wordless, F.col("doc_id")).alias("named")
        ).agg(first.alias(ROW))
        kept = stored(kept.select(ROW), "kept", keep=True)
    return rows.join(bounded_broadcast(kept, MAX_BROADCAST_IDS), ROW, "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share at least 90 % of their three-word
    shingles, directly or through others."""
    return similar_classes(read_table(spark, folder, "documents"), width=3, percent=90)


ship_by_value(__name__)
