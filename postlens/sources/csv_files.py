"""CSV scans and sinks with settings that keep messy text intact.

Spark's CSV defaults lose data on forum text: quoted fields holding line
breaks split into rows, doubled quotes are mangled and the writer trims
edge spaces. Every reader and writer here sets the options that avoid
that. Columns bind by header name, never by position.

``multiLine`` files cannot be split, so one file is read by one task; feed
many files (a glob) or convert once to Parquet for parallel scans.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.functions.numbers import try_parse

READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CORRUPT = "_corrupt_record"
# Files whose headers are read at the same time.
HEADER_READS = 16


def csv_scan(spark: SparkSession, path: str, infer_types: bool = True, **options: str) -> DataFrame:
    """Read CSV files with a header; types inferred from the values."""
    opts = {**READ_OPTIONS, "inferSchema": "true" if infer_types else "false", **options}
    return spark.read.options(**opts).csv(path)


def csv_scan_strings(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read CSV files with a header, every column as text."""
    return csv_scan(spark, path, infer_types=False, **options)


def cast_by_name(raw: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and type the declared columns by header name. Extra columns are
    ignored, missing ones are null. Text that isn't a plain value of its type
    becomes null."""
    present = set(raw.columns)
    out = []
    for f in schema.fields:
        if f.name not in present:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        out.append(try_parse(F.col(f"`{f.name}`"), f.dataType).alias(f.name))
    return raw.select(*out)


def narrowest_types(raw: DataFrame, columns: Sequence[str]) -> dict[str, T.DataType]:
    """For each text column, the narrowest of whole number, decimal number
    and text that all its non-null values fit, from one pass over the rows."""
    if not columns:
        return {}
    fits = [
        F.coalesce(F.min(F.when(F.col(f"`{c}`").isNotNull(), try_parse(F.col(f"`{c}`"), kind).isNotNull())), F.lit(False)).alias(f"{k}{i}")
        for i, c in enumerate(columns) for k, kind in (("long", T.LongType()), ("double", T.DoubleType()))
    ]
    found = raw.agg(*fits).first()
    return {
        c: T.LongType() if found[f"long{i}"] else T.DoubleType() if found[f"double{i}"] else T.StringType()
        for i, c in enumerate(columns)
    }


def csv_scan_files(spark: SparkSession, path: str, corrupt: bool = False, **options: str) -> DataFrame:
    """Read one or many CSV files as one table of text columns, each file
    bound by its own header. With ``corrupt``, a further column holds the
    text of records with too few or too many fields.

    Files may order their columns differently or lack some, which are null
    then. One short read per file finds its header; files with the same one
    are scanned together.
    """
    files = spark.read.text(path).inputFiles()
    with ThreadPool(HEADER_READS) as pool:
        headers = pool.map(lambda f: tuple(csv_scan_strings(spark, f, **options).columns), files)
    scans = []
    for header in dict.fromkeys(headers):
        schema = T.StructType([T.StructField(c, T.StringType()) for c in (*header, *([CORRUPT] if corrupt else []))])
        same = [f for f, h in zip(files, headers, strict=True) if h == header]
        reader = spark.read.options(**{**READ_OPTIONS, "columnNameOfCorruptRecord": CORRUPT, **options})
        scans.append(reader.schema(schema).csv(same))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), scans)


def csv_scan_typed(spark: SparkSession, path: str, schema: T.StructType, **options: str) -> DataFrame:
    """Read declared, typed columns of one or many files, matched by header
    name (not position)."""
    return cast_by_name(csv_scan_files(spark, path, **options), schema)


def _valid_rows(raw_with_corrupt: DataFrame, schema: T.StructType) -> Column:
    ok = F.col(CORRUPT).isNull()
    for f in schema.fields:
        if f.name in raw_with_corrupt.columns and not isinstance(f.dataType, T.StringType):
            c = F.col(f"`{f.name}`")
            ok = ok & (c.isNull() | try_parse(c, f.dataType).isNotNull())
    return ok


def csv_scan_drop_malformed(spark: SparkSession, path: str, schema: T.StructType, **options: str) -> DataFrame:
    """Typed scan that skips rows with the wrong field count or a value that
    does not convert. Validity is decided on every declared column before
    any projection, so later column pruning cannot change which rows drop."""
    raw = csv_scan_files(spark, path, corrupt=True, **options)
    return cast_by_name(raw.filter(_valid_rows(raw, schema)), schema)


def csv_scan_strict(spark: SparkSession, path: str, schema: T.StructType, **options: str) -> DataFrame:
    """Typed scan that fails on the first row that does not decode."""
    raw = csv_scan_files(spark, path, corrupt=True, **options)
    checked = raw.withColumn(
        "__ok",
        F.when(_valid_rows(raw, schema), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("malformed CSV record: "), F.coalesce(F.col(CORRUPT), F.lit("?"))))
        ),
    ).filter(F.col("__ok"))
    return cast_by_name(checked, schema)


def csv_scan_glob(spark: SparkSession, pattern: str, overrides: Mapping[str, str] | None = None, **options: str) -> DataFrame:
    """Read many CSV files as one table, each bound by its own header.
    ``overrides`` gives the types of named columns; all others take the
    narrowest type that fits their values in all files."""
    raw = csv_scan_files(spark, pattern, **options)
    declared = {c: T.DataType.fromDDL(t) for c, t in (overrides or {}).items()}
    types = declared | narrowest_types(raw, [c for c in raw.columns if c not in declared])
    return cast_by_name(raw, T.StructType([T.StructField(c, types[c]) for c in raw.columns]))


def csv_write(df: DataFrame, path: str, **options: str) -> None:
    """Write one CSV file with a header into the new folder ``path`` (an
    existing folder is an error; nothing is deleted).

    One file means one writing task: use this for results and moderate
    tables. The scan and the upstream work stay parallel (repartition, not
    coalesce); only the final write is serial.
    """
    df.repartition(1).write.mode("errorifexists").options(**{**WRITE_OPTIONS, **options}).csv(path)


def csv_write_partitioned(df: DataFrame, path: str, n: int, **options: str) -> None:
    """Write ``df`` as exactly ``n`` CSV files, each with a header, into the
    new folder ``path``. A table of fewer rows leaves some with a header only.

    A scan of at least ``n`` parts is written as it is read, several parts to a
    file, so no row is shuffled."""
    options = {**WRITE_OPTIONS, **options}
    dealt = df.coalesce(n) if df.rdd.getNumPartitions() >= n else df.repartition(n)
    dealt.write.mode("errorifexists").options(**options).csv(path)
    # Parts without rows are not written, so the missing files are added.
    for _ in range(n - len(df.sparkSession.read.text(path).inputFiles())):
        df.limit(0).coalesce(1).write.mode("append").options(**options).csv(path)


def repartition(df: DataFrame, n: int) -> DataFrame:
    """Split a table into ``n`` partitions without changing its rows."""
    return df.repartition(n)
