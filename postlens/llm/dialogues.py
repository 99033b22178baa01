"""Rotate the perspective of dialogues with several parties.

For every participant a dialogue is rendered once more, with this speaker as
the assistant and everyone else as a named user. Only the assistant's words
are trained on; the mask says where they lie in the rendered text. System
messages stay system messages and have no perspective of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.sources.tables import read_table

# Turn numbers in one rendered part; longer dialogues continue in the next.
PART_TURNS = 256


def _message(m: Column, speaker: Column) -> Column:
    own = m["speaker"] == speaker
    head = F.when(own, "<|assistant|>\n").when(m["speaker"] == "system", "<|system|>\n").otherwise(F.concat(F.lit("<|user:"), m["speaker"], F.lit("|>\n")))
    return F.struct(head.alias("head"), m["text"].alias("text"), own.alias("trained"))


def rotate_perspectives(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """conv_id, perspective, part, text and mask, for every participant.

    ``turns`` has conv_id, turn, role (the speaker's name) and text. mask is
    an array of start and end (characters, end exclusive) of the trained
    words, each with its closing mark. Turns are ordered by number, then speaker
    and text; a repeated row counts once. Null text is empty, a null speaker
    is named "unknown", and turns without a number come in a part of their own,
    part null. Dialogues of system messages alone give no row. A part holds
    at most ``part_turns`` turn numbers, so no long dialogue is gathered whole.
    """
    said = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("speaker"), F.coalesce("text", F.lit("")).alias("text")
    ).distinct()
    people = said.filter("speaker != 'system'").select(F.col("conv_id").alias("conv"), F.col("speaker").alias("perspective")).distinct()
    parts = said.groupBy("conv_id", F.floor(F.col("turn") / part_turns).alias("part")).agg(
        F.array_sort(F.collect_list(F.struct("turn", "speaker", "text"))).alias("said")
    )
    seen = parts.join(people, F.col("conv_id").eqNullSafe(F.col("conv"))).withColumn(
        "messages", F.transform("said", lambda m: _message(m, F.col("perspective")))
    )
    end = "<|end|>\n"
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("mask"))

    def place(state: Column, m: Column) -> Column:
        begin = state["at"] + F.length(m["head"])
        stop = begin + F.length(m["text"]) + len("<|end|>")
        span = F.array(F.struct(begin.alias("start"), stop.alias("end")))
        return F.struct((stop + 1).alias("at"), F.when(m["trained"], F.concat(state["mask"], span)).otherwise(state["mask"]).alias("mask"))

    text = F.array_join(F.transform("messages", lambda m: F.concat(m["head"], m["text"], F.lit(end))), "")
    return seen.select("conv_id", "perspective", "part", text.alias("text"), F.aggregate("messages", start, place)["mask"].alias("mask"))


def rotated_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation from every participant's perspective."""
    return rotate_perspectives(read_table(spark, folder, "conversations"))
