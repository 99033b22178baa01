"""Column names and types of the post and language tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The fifteen columns of a post row, in table order, with their Spark types.
POSTS_SCHEMA = T.StructType(
    [
        T.StructField("PostId", T.LongType()),
        T.StructField("PostCreationDate", T.StringType()),
        T.StructField("OwnerUserId", T.LongType()),
        T.StructField("OwnerCreationDate", T.StringType()),
        T.StructField("ReputationAtPostCreation", T.DoubleType()),
        T.StructField("OwnerUndeletedAnswerCountAtPostTime", T.DoubleType()),
        T.StructField("Title", T.StringType()),
        T.StructField("BodyMarkdown", T.StringType()),
        T.StructField("Tag1", T.StringType()),
        T.StructField("Tag2", T.StringType()),
        T.StructField("Tag3", T.StringType()),
        T.StructField("Tag4", T.StringType()),
        T.StructField("Tag5", T.StringType()),
        T.StructField("PostClosedDate", T.StringType()),
        T.StructField("OpenStatus", T.StringType()),
    ]
)
POSTS_COLUMNS = [f.name for f in POSTS_SCHEMA.fields]
TAG_COLUMNS = ["Tag1", "Tag2", "Tag3", "Tag4", "Tag5"]
# Post columns that must hold a number when present.
NUMERIC_POST_COLUMNS = [
    "PostId",
    "OwnerUserId",
    "ReputationAtPostCreation",
    "OwnerUndeletedAnswerCountAtPostTime",
]
AUTHOR_MEASURES = ["ReputationAtPostCreation", "OwnerUndeletedAnswerCountAtPostTime"]

# Paradigm flags of the language dimension, in table order.
FLAGS = [
    "Imperative",
    "Object-oriented",
    "Functional",
    "Procedural",
    "Generic",
    "Reflective",
    "Event-driven",
]
# What the status profiles average: two author measures, then the flags.
MEASURES = AUTHOR_MEASURES + FLAGS

# Raw scraped language table column -> prepared dimension column.
LANGUAGE_RAW_TO_PREPARED = {
    "language": "Language",
    "imperative": "Imperative",
    "object_oriented": "Object-oriented",
    "functional": "Functional",
    "procedural": "Procedural",
    "generic": "Generic",
    "reflective": "Reflective",
    "event_driven": "Event-driven",
    "other_paradigms": "Other paradigm(s)",
    "intended_use": "Intended use",
    "standardized": "Standardized?",
}
LANGUAGE_TEXT_COLUMNS = ["Other paradigm(s)", "Intended use", "Standardized?"]

# The status values the forum defines.
KNOWN_STATUSES = [
    "open",
    "not a real question",
    "off topic",
    "not constructive",
    "too localized",
]

# Alternative spellings of the status profile columns.
NATIVE_PROFILE_NAMES = {
    "OpenStatus": "status",
    "ReputationAtPostCreation": "reputation_at_post_creation",
    "OwnerUndeletedAnswerCountAtPostTime": "owner_undeleted_answer_count_at_post_time",
    "Object-oriented": "ObjectOriented",
    "Event-driven": "EventDriven",
}
