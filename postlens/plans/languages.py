"""The language dimension: from the scraped comparison table to a clean,
lower-case keyed table of 0/1 paradigm flags, plus audits of its keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.text import YES_PATTERN
from postlens.operators.aggregates import dedupe_keep_last
from postlens.operators.cleaning import encode_flags, replace_values
from postlens.schema import FLAGS, LANGUAGE_RAW_TO_PREPARED, LANGUAGE_TEXT_COLUMNS
from postlens.sources.tables import read_language_table


def prepare_languages(raw: DataFrame, pattern: str = YES_PATTERN) -> DataFrame:
    """Turn the raw comparison table into the dimension.

    Columns are renamed to their display headers; the seven paradigm flags
    become 1 where the cell matches ``pattern`` (default: contains "Ye")
    and 0 otherwise, null included; missing descriptive text becomes '0';
    the language name is lower-cased but not trimmed. ``row_idx`` is kept
    as the row order of the scraped table.
    """
    renamed = raw.select(
        F.col("row_idx"), *[F.col(src).alias(dst) for src, dst in LANGUAGE_RAW_TO_PREPARED.items()]
    )
    flagged = encode_flags(renamed, FLAGS, pattern)
    return flagged.withColumns(
        {
            "Language": F.lower(F.col("Language")),
            **{c: F.coalesce(F.col(f"`{c}`"), F.lit("0")) for c in LANGUAGE_TEXT_COLUMNS},
        }
    )


def languages_last_per_name(prepared: DataFrame) -> DataFrame:
    """One dimension row per lower-cased name; the last row of the scraped
    table (greatest row_idx) wins, as in a keyed map built in file order."""
    return dedupe_keep_last(prepared, "Language", "row_idx")


def language_key_conflicts(prepared: DataFrame) -> DataFrame:
    """Names held by two or more prepared rows, their row positions, and
    whether the rows disagree on any paradigm flag."""
    flags = F.array(*[F.col(f"`{c}`") for c in FLAGS])
    return (
        prepared.groupBy("Language")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.array_sort(F.collect_list(F.col("row_idx").cast("long"))).alias("row_idxs"),
            F.count_distinct(flags).alias("flag_versions"),
        )
        .filter(F.col("n") >= 2)
        .select("Language", "row_idxs", (F.col("flag_versions") > 1).alias("flags_differ"))
    )


def language_values_replaced(raw: DataFrame) -> DataFrame:
    """Whole cells 'Yes' become '1' and 'No' become '0' in every text column."""
    return replace_values(raw, {"Yes": "1", "No": "0"})


# Jobs over a folder of tables -------------------------------------------------


def prepare_languages_job(spark: SparkSession, root: str) -> DataFrame:
    return prepare_languages(read_language_table(spark, root))


def languages_last_per_name_job(spark: SparkSession, root: str) -> DataFrame:
    return languages_last_per_name(prepare_languages(read_language_table(spark, root)))


def language_key_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    return language_key_conflicts(prepare_languages(read_language_table(spark, root)))


def language_values_replaced_job(spark: SparkSession, root: str) -> DataFrame:
    return language_values_replaced(read_language_table(spark, root))


# DuckDB SQL stating the prepared dimension, over the raw table registered
# as ``language_table``; other statements use it as a common table.
PREPARED_LANGUAGES_CTE = """
lang AS (
  SELECT row_idx,
         lower(language) AS "Language",
         CASE WHEN coalesce(regexp_matches(imperative, 'Yes*'), false) THEN 1 ELSE 0 END AS "Imperative",
         CASE WHEN coalesce(regexp_matches(object_oriented, 'Yes*'), false) THEN 1 ELSE 0 END AS "Object-oriented",
         CASE WHEN coalesce(regexp_matches(functional, 'Yes*'), false) THEN 1 ELSE 0 END AS "Functional",
         CASE WHEN coalesce(regexp_matches(procedural, 'Yes*'), false) THEN 1 ELSE 0 END AS "Procedural",
         CASE WHEN coalesce(regexp_matches(generic, 'Yes*'), false) THEN 1 ELSE 0 END AS "Generic",
         CASE WHEN coalesce(regexp_matches(reflective, 'Yes*'), false) THEN 1 ELSE 0 END AS "Reflective",
         CASE WHEN coalesce(regexp_matches(event_driven, 'Yes*'), false) THEN 1 ELSE 0 END AS "Event-driven",
         coalesce(other_paradigms, '0') AS "Other paradigm(s)",
         coalesce(intended_use, '0') AS "Intended use",
         coalesce(standardized, '0') AS "Standardized?"
  FROM language_table
)"""

# The last prepared row of every lower-cased name.
LAST_PER_NAME_CTE = PREPARED_LANGUAGES_CTE + """,
last_lang AS (
  SELECT * FROM lang QUALIFY row_number() OVER (PARTITION BY "Language" ORDER BY row_idx DESC) = 1
)"""

PREPARED_LANGUAGES_SQL = "WITH " + PREPARED_LANGUAGES_CTE + "\nSELECT * FROM lang"

LANGUAGES_LAST_PER_NAME_SQL = "WITH " + LAST_PER_NAME_CTE + """
SELECT "Language", row_idx, "Imperative", "Object-oriented", "Functional", "Procedural", "Generic", "Reflective",
       "Event-driven", "Other paradigm(s)", "Intended use", "Standardized?"
FROM last_lang WHERE "Language" IS NOT NULL"""

LANGUAGE_KEY_CONFLICTS_SQL = "WITH " + PREPARED_LANGUAGES_CTE + """
SELECT "Language",
       list_sort(list(row_idx)) AS row_idxs,
       count(DISTINCT [ "Imperative", "Object-oriented", "Functional", "Procedural", "Generic",
                        "Reflective", "Event-driven" ]) > 1 AS flags_differ
FROM lang GROUP BY "Language" HAVING count(*) >= 2"""

LANGUAGE_VALUES_REPLACED_SQL = "SELECT row_idx, " + ", ".join(
    f"CASE {c} WHEN 'Yes' THEN '1' WHEN 'No' THEN '0' ELSE {c} END AS {c}"
    for c in [
        "language",
        "imperative",
        "object_oriented",
        "functional",
        "procedural",
        "generic",
        "reflective",
        "event_driven",
        "other_paradigms",
        "intended_use",
        "standardized",
    ]
) + " FROM language_table"
