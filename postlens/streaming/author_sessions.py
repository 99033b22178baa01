"""Author sessions kept current as posts arrive.

Each micro-batch adds its posts to a stored table of events and forms the
sessions of the authors it touches again, from all their stored events. A
late post therefore lands where its time belongs: it may lengthen a session,
join two of them or start one of its own. Nothing is dropped by a watermark,
and the order of arrival doesn't matter.

Events are stored by groups of authors, so a batch reads only the groups it
touches. Every batch writes its sessions under its own number, and a reader
takes each author's latest ones. A batch that is repeated after a failure
writes the same rows again, which changes neither table's meaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.plans.author_activity import SESSION_GAP_HOURS, author_posts, sessions_of
from postlens.schema import POSTS_SCHEMA
from postlens.streaming.exports_stream import FILES_PER_TRIGGER, read_file_stream

AUTHOR_GROUPS = 64
EVENT_SCHEMA = "OwnerUserId long, created_at timestamp_ntz, PostId long, batch long, author_group int"
SESSION_SCHEMA = "OwnerUserId long, session_start timestamp_ntz, session_end timestamp_ntz, posts long, batch long"
SESSION_COLUMNS = ["OwnerUserId", "session_start", "session_end", "posts"]


def add_posts(spark: SparkSession, posts: DataFrame, base: str, batch_id: int, gap_hours: float = SESSION_GAP_HOURS) -> None:
    """Add one batch of posts to the tables under ``base``."""
    group = F.pmod(F.xxhash64("OwnerUserId"), F.lit(AUTHOR_GROUPS)).cast("int").alias("author_group")
    events = author_posts(posts).select("OwnerUserId", "created_at", "PostId", group)
    events.write.mode("append").partitionBy("author_group").parquet(f"{base}/events/batch={batch_id}")
    # Later batches don't exist yet for this one, also when it is repeated.
    stored = spark.read.schema(EVENT_SCHEMA).parquet(f"{base}/events").filter(F.col("batch") <= batch_id)
    new = stored.filter(F.col("batch") == batch_id)
    groups = [r[0] for r in new.select("author_group").distinct().collect()]
    touched = new.select("OwnerUserId").distinct()
    theirs = stored.filter(F.col("author_group").isin(groups)).join(touched, "OwnerUserId", "left_semi")
    sessions = sessions_of(theirs.select("OwnerUserId", "created_at", "PostId"), gap_hours)
    sessions.select(*SESSION_COLUMNS).write.mode("append").parquet(f"{base}/sessions/batch={batch_id}")


def read_sessions(spark: SparkSession, base: str) -> DataFrame:
    """The current sessions: of each author, those of the latest batch."""
    rows = spark.read.schema(SESSION_SCHEMA).parquet(f"{base}/sessions")
    latest = rows.groupBy("OwnerUserId").agg(F.max("batch").alias("batch"))
    return rows.join(latest, ["OwnerUserId", "batch"], "left_semi").select(*SESSION_COLUMNS).distinct()


def stream_author_sessions(
    spark: SparkSession, source_dir: str, base: str, checkpoint: str,
    file_pattern: str = "*.parquet", max_files_per_trigger: int = FILES_PER_TRIGGER, gap_hours: float = SESSION_GAP_HOURS,
) -> DataFrame:
    """Take in all post files present in ``source_dir`` and return the
    sessions as they stand then."""
    posts = read_file_stream(spark, source_dir, POSTS_SCHEMA, file_pattern, max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        add_posts(batch.sparkSession, batch, base, batch_id, gap_hours)

    writer = posts.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()
    return read_sessions(spark, base)
