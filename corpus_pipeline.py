"""From raw documents to packed training sequences.

Each stage takes what the one before it kept, decides about every document
and hands on a table with the columns of ``documents``; the last one gives
packed sequences. ``run`` stores each stage's result in the shared
folder, so a lost executor never repeats more than one stage. Stages that
compare rows expect such a stored table, whose rows they know by their place in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import decontaminate, packing, personal_data, quality, similar
from postlens.llm.common import ROW, numbered_in_files, stored
from postlens.sources.tables import read_table

# Below this probability of being good text, a document goes.
REJECT_BELOW = 0.5


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the byte network, fitted on the labels, doesn't reject."""
    network = quality.fit_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return quality.quality_scores(docs, network).filter(F.col("score") >= REJECT_BELOW).drop("score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each class that shares 80 % of its five-word shingles."""
    return similar.one_of_each_class(numbered_in_files(docs), width=5, percent=80).drop(ROW)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.without_contaminated(numbered_in_files(docs), read_table(spark, folder, "benchmark")).drop(ROW)


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with identifiers in their text replaced by their kind."""
    return personal_data.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences: the ids of each piece, and where it lies."""
    return packing.packed_sequences(packing.token_pieces(docs, packing.default_tokenizer()))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, applied to the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
