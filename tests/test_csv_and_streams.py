"""CSV scans and sinks on made-up files, and the streaming jobs against
their batch counterparts."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import types as T

from postlens.plans.csv_exchange import posts_csv_partitioned
from postlens.plans.languages import prepare_languages
from postlens.plans.status_profiles import status_profile_lookup
from postlens.sources.csv_files import csv_scan_drop_malformed, csv_scan_strict, csv_scan_typed
from postlens.sources.tables import read_language_table, read_posts

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.DoubleType()), T.StructField("w", T.DoubleType())])


def _write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_drop_malformed_independent_of_projection(spark, tmp_out):
    path = os.path.join(tmp_out, "m.csv")
    _write(path, "k,v,w\na,1,2\nb,oops,3\nc,4\nd,5,6,7\n")
    df = csv_scan_drop_malformed(spark, path, SCHEMA)
    assert [tuple(r) for r in df.collect()] == [("a", 1.0, 2.0)]
    assert [r.k for r in df.select("k").collect()] == ["a"]
    assert df.count() == 1


def test_strict_scan_raises(spark, tmp_out):
    path = os.path.join(tmp_out, "s.csv")
    _write(path, "k,v,w\na,1,2\nb,oops,3\n")
    with pytest.raises(Exception):
        csv_scan_strict(spark, path, SCHEMA).collect()


def test_typed_scan_binds_by_name(spark, tmp_out):
    path = os.path.join(tmp_out, "t.csv")
    _write(path, 'w,extra,k,v\n2,x,"a, ""b""",1\n')
    assert [tuple(r) for r in csv_scan_typed(spark, path, SCHEMA).collect()] == [('a, "b"', 1.0, 2.0)]


def test_partitioned_write_keeps_every_row(spark, data_dir, tmp_out):
    posts = read_posts(spark, f"{data_dir}/odd")
    counts = posts_csv_partitioned(spark, posts, os.path.join(tmp_out, "parts"), n=5).collect()
    assert sorted(r.file_no for r in counts) == list(range(5))
    assert sum(r.rows for r in counts) == posts.count()


def test_stream_status_profile_equals_batch(spark, data_dir, tmp_out):
    from postlens.streaming.exports_stream import stream_status_profile

    root = f"{data_dir}/sf0.01"
    languages = prepare_languages(read_language_table(spark, root))
    src = os.path.join(tmp_out, "posts_in")
    read_posts(spark, root).repartition(3).write.parquet(src)
    streamed = stream_status_profile(
        spark, src, languages, os.path.join(tmp_out, "out"), os.path.join(tmp_out, "ckpt"), max_files_per_trigger=1
    ).collect()
    batch = status_profile_lookup(read_posts(spark, root), languages).collect()
    assert len(streamed) == len(batch)
    for s, b in zip(streamed, batch):
        assert s[0] == b[0]
        assert all(math.isclose(x, y) for x, y in zip(s[1:], b[1:]))


def test_hourly_windows_count_accepted_posts(spark, data_dir, tmp_out):
    from postlens.streaming.jobs import stream_hourly_status_windows_job

    out = stream_hourly_status_windows_job(spark, f"{data_dir}/sf0.001")
    assert out.columns == ["window_start", "window_end", "OpenStatus", "posts"]
    assert out.filter("posts < 1").count() == 0 and out.count() > 0


def test_hourly_windows_drop_resent_records(spark, tmp_out):
    import datetime

    import pyarrow as pa
    import pyarrow.parquet as pq

    from postlens.streaming.exports_stream import stream_hourly_status_windows

    # Made-up export files, one per micro-batch in arrival order.
    first = "PostId,PostCreationDate,OpenStatus\n1,01/02/2010 10:15:00,open\n2,01/02/2010 10:45:00,open\n3,01/02/2010 11:05:00,off topic\n"
    second = "PostId,PostCreationDate,OpenStatus\n4,01/02/2010 10:20:00,open\n4,01/02/2010 10:20:00,open\n"
    arrivals = [
        (1, "a.csv", first),
        (2, "b.csv", second),
        (3, "a.csv", first),  # resent unchanged: not counted again
        (4, "c.csv", second),  # same content under another name: a new file
    ]
    src = os.path.join(tmp_out, "landing")
    os.makedirs(src)
    base = datetime.datetime(2010, 1, 3, tzinfo=datetime.timezone.utc)
    for i, (export_id, name, text) in enumerate(arrivals):
        table = pa.table(
            {
                "export_id": pa.array([export_id], pa.int64()),
                "file_name": [name],
                "arrived_at": pa.array([base + datetime.timedelta(hours=i)], pa.timestamp("us", tz="UTC")),
                "payload": pa.array([text.encode()], pa.binary()),
            }
        )
        path = os.path.join(src, f"part-{i:04d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_600_000_000 + i * 10, 1_600_000_000 + i * 10))
    out = stream_hourly_status_windows(
        spark, src, os.path.join(tmp_out, "out"), os.path.join(tmp_out, "ckpt"), max_files_per_trigger=1
    )
    got = {(str(r.window_start), r.OpenStatus): r.posts for r in out.collect()}
    assert got == {("2010-01-02 10:00:00", "open"): 6, ("2010-01-02 11:00:00", "off topic"): 1}
