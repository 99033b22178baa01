"""Structured Streaming jobs over the export feed and the post dump.

Sources are folders of Parquet files read as a file stream: files are
taken oldest first, ``max_files_per_trigger`` at a time, and the offsets
of every micro-batch are kept in the query's checkpoint folder. A restart
resumes from the checkpoint and replays an unfinished micro-batch with the
same id and the same files.

* ``stream_exports_to_tables`` decodes each micro-batch with the batch
  ingest (:func:`postlens.plans.export_ingest.ingest_batch`) inside
  ``foreachBatch``; the batch id keys every write, so a replay overwrites
  its own output and the ledger skips exports already committed.
* ``stream_hourly_status_windows`` counts exported posts per creation hour
  and status with an event-time watermark; resent records are de-duplicated
  within it, and all state older than the watermark is dropped together with
  records that arrive that late.
* ``stream_status_profile`` keeps the lookup-style status profile current
  as post files arrive, as running per-status sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.functions.dates import ntz_as_utc_instant, try_parse_mdy, utc_wall_clock
from postlens.operators.aggregates import finalize_summary, group_summary
from postlens.operators.joins import bounded_broadcast
from postlens.plans.export_ingest import ingest_batch
from postlens.plans.languages import languages_last_per_name
from postlens.schema import AUTHOR_MEASURES, FLAGS, MEASURES, POSTS_SCHEMA
from postlens.sources.exports import bind_records, tokenize_exports

# Files per micro-batch: enough that per-batch overhead (planning, state
# commits, the ledger write) is spread over many files. The ingest tables
# and the running profile do not depend on it; the windowed count's
# watermark advances between batches, so which records it drops as late does.
FILES_PER_TRIGGER = 64

EXPORTS_SCHEMA = T.StructType(
    [
        T.StructField("export_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("payload", T.BinaryType()),
    ]
)


def read_file_stream(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    file_pattern: str = "*.parquet",
    max_files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """A stream of the Parquet files in ``source_dir`` matching ``file_pattern``."""
    return (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", file_pattern)
        .option("maxFilesPerTrigger", str(max_files_per_trigger))
        .parquet(source_dir)
    )


def _run(writer, checkpoint: str, available_now: bool = True) -> None:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    query.awaitTermination()


def stream_exports_to_tables(
    spark: SparkSession,
    source_dir: str,
    base: str,
    checkpoint: str,
    file_pattern: str = "*.parquet",
    max_files_per_trigger: int = FILES_PER_TRIGGER,
    merge: bool = False,
) -> None:
    """Decode arriving export files into the posts, quarantine and ledger
    tables under ``base``, and with ``merge`` into the current posts as well;
    returns when all present files are processed."""
    stream = read_file_stream(spark, source_dir, EXPORTS_SCHEMA, file_pattern, max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch.sparkSession, batch, base, batch_id, merge)

    _run(stream.writeStream.foreachBatch(each_batch), checkpoint)


def hourly_status_windows(exports: DataFrame, watermark: str = "7 days") -> DataFrame:
    """Windowed counts of exported, accepted post records per creation hour
    and status; records whose creation time is older than the watermark are
    dropped.

    Resent files (same name and content) are dropped record by record: the
    decoder keys each file by a hash of its name and content digest instead
    of its arrival id, so a resent record repeats its original's key (file,
    position, PostId, creation time). A de-duplication within the watermark
    drops the copies, and its state expires with the watermark: a resend
    arriving after that carries creation times the watermark has passed, and
    the windowed count drops it as late.
    """
    keyed = exports.select(
        F.xxhash64("file_name", F.sha2(F.col("payload"), 256)).alias("export_id"), "payload"
    )
    bound = bind_records(tokenize_exports(keyed)).filter(F.col("reason").isNull())
    events = bound.select(
        "export_id",
        "row_no",
        "PostId",
        ntz_as_utc_instant(try_parse_mdy("PostCreationDate")).alias("created_at"),
        "OpenStatus",
    ).filter(F.col("created_at").isNotNull())
    return (
        events.withWatermark("created_at", watermark)
        .dropDuplicatesWithinWatermark(["export_id", "row_no", "PostId", "created_at"])
        .groupBy(F.window("created_at", "1 hour").alias("w"), "OpenStatus")
        .agg(F.count(F.lit(1)).alias("posts"))
        .select(
            utc_wall_clock("w.start").alias("window_start"),
            utc_wall_clock("w.end").alias("window_end"),
            "OpenStatus",
            "posts",
        )
    )


def stream_hourly_status_windows(
    spark: SparkSession,
    source_dir: str,
    out: str,
    checkpoint: str,
    file_pattern: str = "*.parquet",
    max_files_per_trigger: int = FILES_PER_TRIGGER,
    watermark: str = "7 days",
) -> DataFrame:
    """Run the windowed count in update mode; each micro-batch's updated
    windows are stored under its batch id, and the result keeps, per window
    and status, the value of the latest batch."""
    stream = read_file_stream(spark, source_dir, EXPORTS_SCHEMA, file_pattern, max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        # Appended, never overwritten: a replayed batch adds identical rows,
        # which the reader's per-key latest value absorbs.
        batch.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(
            f"{out}/updates/batch_id={batch_id}"
        )

    _run(hourly_status_windows(stream, watermark).writeStream.outputMode("update").foreachBatch(each_batch), checkpoint)
    return latest_window_counts(spark, out)


def latest_window_counts(spark: SparkSession, out: str) -> DataFrame:
    updates = spark.read.parquet(f"{out}/updates")
    keys = ["window_start", "window_end", "OpenStatus"]
    latest = updates.groupBy(*keys).agg(F.max_by("posts", "batch").alias("posts"))
    return latest.select(*keys, "posts")


def stream_status_profile(
    spark: SparkSession,
    source_dir: str,
    languages: DataFrame,
    out: str,
    checkpoint: str,
    file_pattern: str = "*.parquet",
    max_files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """Keep the lookup-style status profile current as post files arrive.

    Each micro-batch is enriched from the static, de-duplicated language
    table (broadcast after a size check) and folded into running per-status
    sums and row counts held in the checkpointed state store. Every batch
    writes the full (one row per status) snapshot under its id; the result
    is the latest snapshot, finalized into means.
    """
    dimension = languages.select("row_idx", "Language", *[F.col(f"`{f}`") for f in FLAGS])
    lookup = bounded_broadcast(languages_last_per_name(dimension))
    posts = read_file_stream(spark, source_dir, POSTS_SCHEMA, file_pattern, max_files_per_trigger)
    complete = posts.select("OpenStatus", "Tag1", *AUTHOR_MEASURES).filter(
        F.col("ReputationAtPostCreation").isNotNull()
        & ~F.isnan("ReputationAtPostCreation")
        & F.col("OwnerUndeletedAnswerCountAtPostTime").isNotNull()
        & ~F.isnan("OwnerUndeletedAnswerCountAtPostTime")
    )
    joined = complete.join(lookup, complete["Tag1"] == lookup["Language"], "left")
    summary = group_summary(joined, ["OpenStatus"], MEASURES)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        # Appended, never overwritten: a replayed batch adds an identical
        # snapshot, and the reader keeps one row per status.
        batch.write.mode("append").parquet(f"{out}/snapshots/batch_id={batch_id}")

    _run(summary.writeStream.outputMode("complete").foreachBatch(each_batch), checkpoint)
    snapshots = spark.read.parquet(f"{out}/snapshots")
    last = snapshots.agg(F.max("batch_id")).first()[0]
    latest = snapshots.filter(F.col("batch_id") == F.lit(last)).drop("batch_id").dropDuplicates(["OpenStatus"])
    profile = finalize_summary(latest, ["OpenStatus"], MEASURES, zero_default=True)
    return profile.select("OpenStatus", *[F.col(f"`{m}`") for m in MEASURES]).orderBy("OpenStatus")
