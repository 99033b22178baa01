"""Find benchmark items inside documents, however long the documents are.

An item is short and a document may be long, so their Jaccard similarity
says little. What counts is containment: the share of the item's distinct
five-word shingles that the document holds.

Items are partitioned by the size of their shingle sets, in powers of two.
Each item is represented by its MinHash values: the shingles with its
smallest hashes, as many as its partition needs so that a document holding
enough of any item in it must hold one of them. A document becomes a
candidate by holding such a shingle and is then verified by counting
the shingles it shares, as text. Nothing depends on chance, so no match at or above
the threshold is missed.

All work is built-in expressions and joins on shingle hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.common import ROW, numbered, stored
from postlens.operators.joins import bounded_broadcast
from postlens.sources.tables import read_table

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
# MinHash rows or ids shipped whole to every task; more of them are joined by shuffle.
MAX_BROADCAST_ROWS = 1_000_000


def _words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _shingles(words: Column, of: type | None = None) -> Column:
    """Every run of five words, as a hash or joined by blanks; of fewer
    words the whole sequence, of none nothing."""

    def run(i: Column) -> list[Column]:
        return [F.get(words, i + k) for k in range(SHINGLE_WORDS)]

    make = (lambda i: F.concat_ws(" ", *run(i))) if of is str else (lambda i: F.xxhash64(*run(i)))
    last = F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0))
    return F.when(F.size(words) > 0, F.transform(F.sequence(F.lit(0), last), make))


def item_signatures(items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """item_id, n_shingles and hash: each item's MinHash values."""
    sets = items.select("item_id", _words(F.col("text")).alias("words")).select(
        "item_id", F.array_sort(F.array_distinct(_shingles(F.col("words")))).alias("hashes")
    )
    # The largest set in the partition: the power of two at or above the size.
    upper = F.pow(F.lit(2.0), F.ceil(F.log2(F.size("hashes"))))
    kept = F.floor((1 - containment) * upper + 1e-9).cast("int") + 1
    return sets.select("item_id", F.size("hashes").alias("n_shingles"), F.explode(F.slice("hashes", F.lit(1), kept)).alias("hash"))


def contaminated(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """doc_id and item_id of every document that holds at least
    ``containment`` of an item's shingles, with shared, n_shingles and the
    containment itself.

    Case, punctuation and white space are ignored. Null, empty and wordless
    texts match nothing. An item of fewer than five words matches only a
    document of just these words. A document or item id that occurs more
    than once counts with all its texts together. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text").filter("doc_id is not null")
    items = items.select("item_id", "text").filter("item_id is not null and text is not null")
    signatures = bounded_broadcast(item_signatures(items, containment).select("item_id", "hash"), MAX_BROADCAST_ROWS)
    probes = docs.select("doc_id", _words(F.col("text")).alias("words")).select(
        "doc_id", F.explode(_shingles(F.col("words"))).alias("hash")
    )
    candidates = stored(probes.join(signatures, "hash").select("doc_id", "item_id").distinct(), "candidates")

    def as_text(table: DataFrame, key: str) -> DataFrame:
        words = table.select(key, _words(F.col("text")).alias("words"))
        return words.select(key, F.explode(F.array_distinct(_shingles(F.col("words"), str))).alias("shingle")).distinct()

    item_shingles = as_text(items, "item_id")
    sizes = item_shingles.groupBy("item_id").agg(F.count("*").alias("n_shingles"))
    wanted = candidates.join(item_shingles, "item_id")
    suspects = bounded_broadcast(candidates.select("doc_id").distinct(), MAX_BROADCAST_ROWS)
    held = as_text(docs.join(suspects, "doc_id", "left_semi"), "doc_id")
    return (
        held.join(wanted, ["doc_id", "shingle"])
        .groupBy("doc_id", "item_id")
        .agg(F.count("*").alias("shared"))
        .join(sizes, "item_id")
        .withColumn("containment", F.col("shared") / F.col("n_shingles"))
        .filter(F.col("containment") >= containment)
        .select("doc_id", "item_id", "shared", "n_shingles", "containment")
    )


def without_contaminated(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """``docs`` without the rows whose text holds an item. Every row is judged
    by its own text, also if it has no doc_id or shares one."""
    rows = numbered(docs, "rows")
    found = contaminated(rows.select(F.col(ROW).alias("doc_id"), "text"), items, containment)
    found = stored(found.select(F.col("doc_id").alias(ROW)).distinct(), "contaminated")
    return rows.join(bounded_broadcast(found, MAX_BROADCAST_ROWS), ROW, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the items they hold."""
    return contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
