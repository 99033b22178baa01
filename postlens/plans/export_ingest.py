"""Ingesting the export feed into stored tables, exactly once.

``ingest_batch`` is the one unit of work, shared by the batch job and the
streaming job (which calls it from ``foreachBatch``). An attempt at a batch
writes, under its batch id and a name of its own:

* ``posts``      - accepted, typed post records;
* ``quarantine`` - rejected records with their reason;
* ``ledger``     - one row per export examined, with its record counts;
* ``current``    - if asked for, one current row per post, in the buckets of
  posts that the batch touches;
* ``commits``    - one record, written last, that makes all of it count.

Nothing is overwritten or deleted. Readers use committed attempts only, so a
crash at any write leaves what was there before. An export already in the
ledger is never examined again, so reruns and restarts add nothing twice.

Files may arrive in any order. Of an export that was sent more than once, the
first one to be read is decoded, and readers report its records under the
copy that arrived first. So the tables don't depend on how exports were
dealt into batches.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.dates import utc_day
from postlens.operators.joins import bounded_broadcast
from postlens.schema import POSTS_COLUMNS, POSTS_SCHEMA
from postlens.sources.exports import (
    accepted_posts,
    bind_records,
    column_type_profile,
    export_arrivals,
    export_file_validation,
    latest_per_post,
    rejected_records,
    tokenize_exports,
)
from postlens.session import new_work_dir
from postlens.sources.tables import read_post_exports

ATTEMPT = "batch long, attempt string"
LEDGER = "export_id long, file_name string, digest string, arrived_at timestamp, is_resend boolean, accepted long, rejected long"
POSTS = "export_id long, row_no int, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in POSTS_SCHEMA.fields)
QUARANTINE = "export_id long, row_no int, reason string"
CURRENT = f"{POSTS}, arrived_at timestamp, bucket int"
# Posts are merged in so many parts; a batch rewrites those it touches.
MERGE_BUCKETS = 64


def _table(spark: SparkSession, base: str, name: str, schema: str) -> DataFrame:
    """All attempts at a table; no rows if it was never written."""
    try:
        return spark.read.schema(f"{schema}, {ATTEMPT}").parquet(f"{base}/{name}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], f"{schema}, {ATTEMPT}")


def _commits(spark: SparkSession, base: str) -> DataFrame:
    """Committed attempts and their order: a row per batch."""
    schema = f"{ATTEMPT}, number long"
    try:
        return spark.read.schema(schema).json(f"{base}/commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _committed(spark: SparkSession, base: str, name: str, schema: str) -> DataFrame:
    done = _commits(spark, base).select("batch", "attempt")
    return _table(spark, base, name, schema).join(done, ["batch", "attempt"], "left_semi").drop("batch", "attempt")


def read_ledger(spark: SparkSession, base: str) -> DataFrame:
    """One row per export taken in so far."""
    return _committed(spark, base, "ledger", LEDGER)


def _first_copies(ledger: DataFrame) -> DataFrame:
    """Per file name and content: the copy that arrived first."""
    return ledger.groupBy("file_name", "digest").agg(F.min(F.struct("arrived_at", "export_id")).alias("first"))


def _under_first_copy(rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """``rows`` with the export_id and arrived_at of their export's first copy."""
    decoded = ledger.filter(~F.col("is_resend")).select("export_id", "file_name", "digest")
    names = decoded.join(_first_copies(ledger), ["file_name", "digest"]).select("export_id", "first")
    others = [c for c in rows.columns if c not in ("export_id", "arrived_at")]
    return rows.join(names, "export_id").select(F.col("first.export_id").alias("export_id"), *others, "first.arrived_at")


def ingest_batch(spark: SparkSession, exports: DataFrame, base: str, batch_id: int, merge: bool = False) -> None:
    """Decode one batch of arriving exports into the stored tables under
    ``base``. With ``merge``, also merge its posts into the current ones."""
    attempt = "a" + uuid.uuid4().hex

    def write(df: DataFrame, name: str, *by: str) -> None:
        df.write.partitionBy(*by).parquet(f"{base}/{name}/batch={batch_id}/attempt={attempt}")

    ledger = read_ledger(spark, base)
    arrivals = export_arrivals(exports).join(ledger.select("export_id"), "export_id", "left_anti")
    seen = ledger.select("file_name", "digest", F.lit(True).alias("seen")).distinct()
    arrivals = arrivals.join(seen, ["file_name", "digest"], "left").withColumn("is_resend", F.col("is_resend") | F.col("seen").isNotNull())
    # Both tables are used several times below. A reliable checkpoint (in the
    # shared checkpoint folder) fixes their content and cuts the lineage, so
    # a lost executor never re-reads a ledger this batch is about to change.
    arrivals = arrivals.drop("seen").checkpoint(eager=True)
    # Hardly any export is left out, and their ids are few, so the files
    # themselves stay where they are.
    known = arrivals.filter("is_resend").select("export_id").unionByName(ledger.select("export_id"))
    known = known.join(exports.select("export_id"), "export_id", "left_semi").distinct()
    fresh = exports.join(bounded_broadcast(known), "export_id", "left_anti")
    bound = bind_records(tokenize_exports(fresh)).drop("header", "fields").checkpoint(eager=True)
    write(accepted_posts(bound), "posts")
    write(rejected_records(bound), "quarantine")
    per_export = bound.groupBy("export_id").agg(
        F.count_if(F.col("reason").isNull()).alias("accepted"), F.count_if(F.col("reason").isNotNull()).alias("rejected")
    )
    entries = arrivals.select("export_id", "file_name", "digest", "arrived_at", "is_resend").join(per_export, "export_id", "left")
    write(entries, "ledger")
    if merge:
        write(_merged(spark, base, accepted_posts(bound), ledger, entries), "current", "bucket")
    number = (_commits(spark, base).agg(F.max("number")).first()[0] or 0) + 1
    record = spark.createDataFrame([(batch_id, attempt, number)], f"{ATTEMPT}, number long")
    record.coalesce(1).write.mode("append").json(f"{base}/commits")


def _bucket() -> Column:
    return F.pmod(F.xxhash64("PostId"), F.lit(MERGE_BUCKETS)).cast("int")


def _merged(spark: SparkSession, base: str, new: DataFrame, ledger: DataFrame, entries: DataFrame) -> DataFrame:
    """The current rows of all buckets that a batch's posts belong to."""
    everything = ledger.unionByName(entries)
    new = _under_first_copy(new, everything).filter("PostId IS NOT NULL").withColumn("bucket", _bucket())
    # An earlier copy of an export that is merged already moves its posts back
    # in time. What they had replaced is no longer in the merged rows then, so
    # those are made again from all records.
    before = _first_copies(ledger).withColumnRenamed("first", "was")
    if not _first_copies(everything).join(before, ["file_name", "digest"]).filter("first < was").isEmpty():
        history = _committed(spark, base, "posts", POSTS)
        rows = _under_first_copy(history, everything).filter("PostId IS NOT NULL").withColumn("bucket", _bucket()).unionByName(new)
    else:
        touched = [r["bucket"] for r in new.select("bucket").distinct().collect()]
        rows = _current_rows(spark, base).filter(F.col("bucket").isin(touched)).unionByName(new)
    return latest_per_post(rows, "arrived_at", "bucket")


def _current_rows(spark: SparkSession, base: str) -> DataFrame:
    """Each bucket as its latest committed attempt left it."""
    rows = _table(spark, base, "current", CURRENT)
    written = rows.select("bucket", "attempt").distinct().join(_commits(spark, base), "attempt")
    latest = written.groupBy("bucket").agg(F.max_by("attempt", "number").alias("attempt"))
    # At most one name per bucket: as a filter it keeps older files unread.
    names = [f"{r['bucket']} {r['attempt']}" for r in latest.collect()]
    return rows.filter(F.concat_ws(" ", "bucket", "attempt").isin(names)).drop("batch", "attempt")


def read_ingested_posts(spark: SparkSession, base: str) -> DataFrame:
    rows = _under_first_copy(_committed(spark, base, "posts", POSTS), read_ledger(spark, base))
    return rows.select("export_id", "row_no", *POSTS_COLUMNS)


def read_quarantine(spark: SparkSession, base: str) -> DataFrame:
    rows = _under_first_copy(_committed(spark, base, "quarantine", QUARANTINE), read_ledger(spark, base))
    return rows.select("export_id", "row_no", "reason")


def read_daily_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Per day of arrival: files, how many were sent before, and the records
    of the others."""
    ledger = read_ledger(spark, base)
    counts = ledger.groupBy("file_name", "digest").agg(
        F.min(F.struct("arrived_at", "export_id")).alias("first"), F.sum("accepted").alias("a"), F.sum("rejected").alias("r")
    )
    rows = ledger.select("export_id", "file_name", "digest", "arrived_at").join(counts, ["file_name", "digest"])
    is_first = F.col("export_id") == F.col("first.export_id")
    return rows.groupBy(utc_day("arrived_at").alias("day")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(~is_first).alias("resends"),
        F.coalesce(F.sum(F.when(is_first, F.col("a"))), F.lit(0)).alias("accepted"),
        F.coalesce(F.sum(F.when(is_first, F.col("r"))), F.lit(0)).alias("rejected"),
    )


def current_posts(spark: SparkSession, base: str) -> DataFrame:
    """The merged posts table, one row per PostId: the record of the export
    that arrived last (then export id, then row number)."""
    return _current_rows(spark, base).select(*POSTS_COLUMNS, "export_id", "row_no")


def batch_id_of(exports: DataFrame) -> int:
    """A deterministic id for a set of exports (order independent)."""
    row = exports.agg(F.sum(F.xxhash64("export_id") % F.lit(1 << 40)).alias("s")).first()
    return abs(int(row["s"] or 0)) % (1 << 52)


def ingest_exports(spark: SparkSession, exports: DataFrame, base: str, merge: bool = False) -> DataFrame:
    """Ingest every export not yet in the ledger as one batch, and return the
    committed posts table."""
    ingest_batch(spark, exports, base, batch_id_of(exports), merge)
    return read_ingested_posts(spark, base)


# Jobs over a folder of tables -------------------------------------------------


def ingest_post_exports_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest_exports(spark, read_post_exports(spark, root), new_work_dir(spark, "exports"))


def post_export_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    base = new_work_dir(spark, "exports")
    ingest_exports(spark, read_post_exports(spark, root), base)
    return read_quarantine(spark, base)


def export_file_validation_job(spark: SparkSession, root: str) -> DataFrame:
    return export_file_validation(read_post_exports(spark, root))


def column_type_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return column_type_profile(read_post_exports(spark, root))


def posts_upsert_from_exports_job(spark: SparkSession, root: str) -> DataFrame:
    base = new_work_dir(spark, "exports")
    ingest_exports(spark, read_post_exports(spark, root), base, merge=True)
    return current_posts(spark, base)
