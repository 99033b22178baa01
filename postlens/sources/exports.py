"""Decoding the raw CSV export feed.

Each ``post_exports`` row holds one whole CSV file as bytes. Files differ
in column order and extra or missing columns, so the header of each file
binds its own records by name.

Only the tokenizing of a payload into records runs in Python: an Arrow
batched ``mapInPandas`` decodes each file with the standard library CSV
reader, which handles quoted commas, doubled quotes and line breaks.
Everything else - header binding, type checks, resend detection,
rejection reasons and counting - is Spark SQL on the tokenized records.
Files are independent, so the tokenizing scales with the number of tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.functions.numbers import DOUBLE_TEXT, LONG_TEXT, try_parse
from postlens.schema import NUMERIC_POST_COLUMNS, POSTS_COLUMNS, POSTS_SCHEMA
from postlens.workers import ship_by_value

ship_by_value(__name__)

TOKEN_SCHEMA = T.StructType(
    [
        T.StructField("export_id", T.LongType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("fields", T.ArrayType(T.StringType())),
    ]
)

REASON_FIELD_COUNT = "field_count"
REASON_BAD_NUMBER = "bad_number"

# Characters of records that a task holds before it passes them on.
HELD_CHARS = 4_000_000


def _tokenize_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Split each payload into CSV records. Row 0 is the header; every data
    record carries its file's header. Invalid UTF-8 bytes become one U+FFFD
    each. Blank lines outside quotes are no records. Records end with LF or CRLF;
    a lone CR is content. Files are read line by line and records passed on in
    small parts, so memory does not grow with the files or their number."""
    import codecs
    import csv
    import io
    import re

    # Stands for a lone CR while records are split; decoded text never holds it.
    held_cr = "\udc0d"

    def per_byte(err: UnicodeDecodeError):
        return "\ufffd" * (err.end - err.start), err.end

    codecs.register_error("postlens_per_byte", per_byte)
    # A post's body may be longer than the reader's default limit.
    csv.field_size_limit(2**31 - 1)

    def records(payload: bytes) -> Iterator[list[str]]:
        lines = io.TextIOWrapper(io.BytesIO(payload), "utf-8", "postlens_per_byte", newline="\n")
        if not re.search(rb"\r(?!\n)", payload):
            yield from filter(None, csv.reader(lines))
            return
        for record in filter(None, csv.reader(re.sub(r"\r(?!\n)", held_cr, line) for line in lines)):
            yield [field.replace(held_cr, "\r") for field in record]

    columns = ["export_id", "row_no", "header", "fields"]
    held, size = [], 0
    for batch in batches:
        for export_id, payload in zip(batch["export_id"], batch["payload"]):
            header = None
            for i, record in enumerate(records(bytes(payload))):
                if header is None:
                    header = record
                    header_size = sum(map(len, header))
                held.append((export_id, i, header, record))
                size += header_size + sum(map(len, record))
                if size > HELD_CHARS:
                    yield pd.DataFrame(held, columns=columns)
                    held, size = [], 0
            if header is None:
                held.append((export_id, 0, [], []))
    if held:
        yield pd.DataFrame(held, columns=columns)


def tokenize_exports(exports: DataFrame) -> DataFrame:
    """(export_id, row_no, header, fields) for every record of every export;
    row_no 0 is the header record."""
    return exports.select("export_id", "payload").mapInPandas(_tokenize_batches, TOKEN_SCHEMA)


def export_arrivals(exports: DataFrame) -> DataFrame:
    """Per export: identity, arrival, content digest, whether it is a resend
    of an earlier arrival (earlier arrived_at, then smaller export_id) with
    the same file name and payload, and whether the payload is valid UTF-8.

    The payload is reduced to a SHA-256 digest before the resend window, so
    only fixed-size metadata is shuffled.
    """
    meta = exports.select(
        "export_id",
        "file_name",
        "arrived_at",
        F.sha2(F.col("payload"), 256).alias("digest"),
        (~F.is_valid_utf8(F.col("payload").cast("string"))).alias("invalid_utf8"),
    )
    first = Window.partitionBy("file_name", "digest").orderBy("arrived_at", "export_id")
    return meta.withColumn("is_resend", F.row_number().over(first) > 1)


def _field(name: str) -> Column:
    idx = F.array_position(F.col("header"), F.lit(name))
    value = F.when(idx > 0, F.try_element_at(F.col("fields"), idx.cast("int")))
    return F.nullif(value, F.lit(""))


def bind_records(tokens: DataFrame) -> DataFrame:
    """Data records bound to the posts columns by header name, typed, with a
    rejection reason (null when accepted)."""
    return _bind(tokens.filter(F.col("row_no") > 0))


def _bind(records: DataFrame) -> DataFrame:
    raw = records.select(
        "export_id", "row_no", "header", "fields", *[_field(c).alias(f"__raw_{c}") for c in POSTS_COLUMNS]
    )
    typed = {f.name: try_parse(F.col(f"__raw_{f.name}"), f.dataType) for f in POSTS_SCHEMA.fields}
    bad_number = F.lit(False)
    for c in NUMERIC_POST_COLUMNS:
        bad_number = bad_number | (F.col(f"__raw_{c}").isNotNull() & typed[c].isNull())
    reason = F.when(F.size("fields") != F.size("header"), F.lit(REASON_FIELD_COUNT)).when(
        bad_number, F.lit(REASON_BAD_NUMBER)
    )
    return raw.select(
        "export_id",
        "row_no",
        *[typed[c].alias(c) for c in POSTS_COLUMNS],
        reason.alias("reason"),
        "header",
        "fields",
    )


def _tokenize_fresh(exports: DataFrame) -> DataFrame:
    fresh = export_arrivals(exports).filter(~F.col("is_resend")).select("export_id")
    return tokenize_exports(exports.join(fresh, "export_id", "left_semi"))


def decode_exports(exports: DataFrame) -> DataFrame:
    """Bound records of the non-resent exports only."""
    return bind_records(_tokenize_fresh(exports))


def accepted_posts(bound: DataFrame) -> DataFrame:
    return bound.filter(F.col("reason").isNull()).select("export_id", "row_no", *POSTS_COLUMNS)


def rejected_records(bound: DataFrame) -> DataFrame:
    return bound.filter(F.col("reason").isNotNull()).select("export_id", "row_no", "reason")


def export_file_validation(exports: DataFrame) -> DataFrame:
    """One verdict per export, resends included: record counts, accepted and
    rejected rows, invalid bytes, resend, strict-reader outcome, and the
    header's extra and missing posts columns."""
    # One tokenizing pass: the header row (row_no 0) and the data records are
    # bound together and counted in one aggregate per export.
    bound = _bind(tokenize_exports(exports))
    data = F.col("row_no") > 0
    counts = bound.groupBy("export_id").agg(
        F.any_value("header").alias("header"),
        F.count_if(data).cast("int").alias("records"),
        F.count_if(data & F.col("reason").isNull()).cast("int").alias("accepted"),
        F.count_if(data & F.col("reason").isNotNull()).cast("int").alias("rejected"),
    )
    known = F.array(*[F.lit(c) for c in POSTS_COLUMNS])
    arrivals = export_arrivals(exports).select("export_id", "file_name", "invalid_utf8", "is_resend")
    out = arrivals.join(counts, "export_id", "left")
    zero = F.lit(0).cast("int")
    return out.select(
        "export_id",
        "file_name",
        F.coalesce("records", zero).alias("records"),
        F.coalesce("accepted", zero).alias("accepted"),
        F.coalesce("rejected", zero).alias("rejected"),
        "invalid_utf8",
        "is_resend",
        (F.coalesce("rejected", zero) == 0).alias("strict_ok"),
        F.filter(F.coalesce("header", F.array().cast("array<string>")), lambda h: ~F.array_contains(known, h)).alias(
            "extra_columns"
        ),
        F.filter(known, lambda c: ~F.array_contains(F.coalesce("header", F.array().cast("array<string>")), c)).alias(
            "missing_columns"
        ),
    )


def column_type_profile(exports: DataFrame) -> DataFrame:
    """For every header name over all non-resent files, the narrowest type all
    its non-empty values fit: long, else double, else string. Records whose
    field count differs from their header's are left out."""
    records = _tokenize_fresh(exports).filter(F.size("fields") == F.size("header"))
    cells = records.select("row_no", F.explode(F.arrays_zip(F.col("header").alias("name"), F.col("fields").alias("value"))).alias("c"))
    # Header records name the columns of files that hold nothing else.
    value = F.when(F.col("row_no") > 0, F.col("c.value"))
    non_empty = value.isNotNull() & (F.length(value) > 0)
    long_ok = non_empty & value.rlike(LONG_TEXT) & value.try_cast("long").isNotNull()
    as_double = value.try_cast("double")
    double_ok = non_empty & value.rlike(DOUBLE_TEXT) & as_double.isNotNull() & ~F.isnan(as_double) & (
        F.abs(as_double) != F.lit(float("inf"))
    )
    prof = cells.groupBy(F.col("c.name").alias("column_name")).agg(
        F.count_if(non_empty).alias("non_empty"),
        F.count_if(long_ok).alias("long_ok"),
        F.count_if(double_ok).alias("double_ok"),
    )
    inferred = (
        F.when(F.col("non_empty") == 0, F.lit("string"))
        .when(F.col("long_ok") == F.col("non_empty"), F.lit("long"))
        .when(F.col("double_ok") == F.col("non_empty"), F.lit("double"))
        .otherwise(F.lit("string"))
    )
    return prof.withColumn("inferred_type", inferred)


def latest_per_post(accepted_with_arrival: DataFrame, *kept: str) -> DataFrame:
    """One row per PostId: the record of the latest-merged export (arrived_at,
    then export_id), and within an export the largest row_no, with the
    ``kept`` columns. ``max_by`` is a two-phase aggregate, so frequently
    updated posts do not skew."""
    order = F.struct("arrived_at", "export_id", "row_no")
    columns = [*[c for c in POSTS_COLUMNS if c != "PostId"], "export_id", "row_no", *kept]
    merged = (
        accepted_with_arrival.filter(F.col("PostId").isNotNull())
        .groupBy("PostId")
        .agg(F.max_by(F.struct(*columns), order).alias("r"))
    )
    return merged.select("PostId", *[F.col("r").getField(c).alias(c) for c in columns])
