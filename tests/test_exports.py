"""The export-feed decoder on made-up CSV files: header binding by name,
quoting, line endings, invalid bytes, rejects, resends and exactly-once
ingest."""

from __future__ import annotations

import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from postlens.plans.export_ingest import (
    current_posts,
    ingest_batch,
    ingest_exports,
    read_daily_arrivals,
    read_ingested_posts,
    read_quarantine,
)
from postlens.schema import POSTS_COLUMNS
from postlens.sources import exports
from postlens.sources.exports import column_type_profile, export_file_validation

HEADER = ",".join(POSTS_COLUMNS)

# Made-up export files for the tests: values are invented.
FILE_A = (
    HEADER + "\r\n"
    '1,07/31/2008 21:42:52,10,2008-01-01,5,2,"Title, with comma","Body ""quoted""\r\nsecond line",rust,,,,,,open\r\n'
    "2,7/4/2008 1:2:3,11,2008-01-02,,0,t2,  edge spaces  ,c,,,,,,open\r\n"
    "3,7/4/2008 1:2:3,12,2008-01-02,oops,0,t3,b3,c,,,,,,open\r\n"
    "4,7/4/2008 1:2:3,13\r\n"
).encode()
FILE_B = (
    "OpenStatus,Score,PostId,Title,BodyMarkdown,Tag1,Tag2,Tag3,PostCreationDate,OwnerUserId,"
    "OwnerCreationDate,ReputationAtPostCreation,OwnerUndeletedAnswerCountAtPostTime,PostClosedDate\n"
    "off topic,3,1,new title,caf\xe9 body,rust,,,08/01/2008 00:00:00,10,2008-01-01,6,2,\n"
).encode("latin-1")
FILE_B = FILE_B.replace(b"caf\xe9", b"caf\xff")


def _exports(spark, rows):
    return spark.createDataFrame(rows, "export_id long, file_name string, arrived_at timestamp, payload binary")


@pytest.fixture()
def feed(spark):
    t0 = datetime.datetime(2010, 1, 1, 12, 0, 0)
    return _exports(
        spark,
        [
            (1, "a.csv", t0, bytearray(FILE_A)),
            (2, "b.csv", t0 + datetime.timedelta(days=1), bytearray(FILE_B)),
            (3, "a.csv", t0 + datetime.timedelta(days=2), bytearray(FILE_A)),
        ],
    )


def test_ingest_accepts_rejects_and_skips_resends(spark, feed, tmp_out):
    posts = {(r.export_id, r.row_no): r for r in ingest_exports(spark, feed, tmp_out).collect()}
    assert set(posts) == {(1, 1), (1, 2), (2, 1)}
    first = posts[(1, 1)]
    assert first.Title == "Title, with comma"
    assert first.BodyMarkdown == 'Body "quoted"\r\nsecond line'
    assert first.ReputationAtPostCreation == 5.0 and first.Tag2 is None
    assert posts[(1, 2)].BodyMarkdown == "  edge spaces  "
    assert posts[(1, 2)].ReputationAtPostCreation is None
    other = posts[(2, 1)]
    assert other.OpenStatus == "off topic" and other.BodyMarkdown == "caf\ufffd body" and other.Tag4 is None
    rejects = sorted(tuple(r) for r in read_quarantine(spark, tmp_out).collect())
    assert rejects == [(1, 3, "bad_number"), (1, 4, "field_count")]


def test_rerun_adds_nothing(spark, feed, tmp_out):
    ingest_exports(spark, feed, tmp_out)
    before = sorted(tuple(r) for r in read_ingested_posts(spark, tmp_out).collect())
    ingest_exports(spark, feed, tmp_out)
    ingest_batch(spark, feed, tmp_out, 99)
    after = sorted(tuple(r) for r in read_ingested_posts(spark, tmp_out).collect())
    assert before == after
    assert read_quarantine(spark, tmp_out).count() == 2


def test_upsert_keeps_latest_arrival(spark, feed, tmp_out):
    ingest_exports(spark, feed, tmp_out, merge=True)
    current = {r.PostId: r for r in current_posts(spark, tmp_out).collect()}
    assert current[1].export_id == 2 and current[1].Title == "new title"
    assert current[2].export_id == 1


def test_daily_arrivals(spark, feed, tmp_out):
    ingest_exports(spark, feed, tmp_out)
    days = {r.day: tuple(r)[1:] for r in read_daily_arrivals(spark, tmp_out).collect()}
    assert days == {
        datetime.date(2010, 1, 1): (1, 0, 2, 2),
        datetime.date(2010, 1, 2): (1, 0, 1, 0),
        datetime.date(2010, 1, 3): (1, 1, 0, 0),
    }


def test_file_validation(spark, feed):
    rows = {r.export_id: r for r in export_file_validation(feed).collect()}
    a, b, again = rows[1], rows[2], rows[3]
    assert (a.records, a.accepted, a.rejected, a.strict_ok, a.is_resend) == (4, 2, 2, False, False)
    assert (b.records, b.accepted, b.rejected, b.strict_ok, b.invalid_utf8) == (1, 1, 0, True, True)
    assert b.extra_columns == ["Score"] and b.missing_columns == ["Tag4", "Tag5"]
    assert again.is_resend and not a.invalid_utf8


def test_column_type_profile(spark, feed):
    prof = {r.column_name: r for r in column_type_profile(feed).collect()}
    assert prof["PostId"].inferred_type == "long"
    assert prof["ReputationAtPostCreation"].inferred_type == "string"
    assert prof["Score"].inferred_type == "long"
    assert prof["Tag2"].non_empty == 0 and prof["Tag2"].inferred_type == "string"


def test_stream_restart_equals_batch(spark, feed, tmp_out):
    from postlens.streaming.exports_stream import stream_exports_to_tables

    landing = f"{tmp_out}/landing"
    rows = feed.orderBy("arrived_at").collect()
    for i, row in enumerate(rows[:2]):
        _exports(spark, [tuple(row)]).coalesce(1).write.parquet(f"{landing}/part{i}")
    import glob
    import os
    import shutil

    flat = f"{tmp_out}/flat"
    os.makedirs(flat)

    def publish(i):
        for path in glob.glob(f"{landing}/part{i}/*.parquet"):
            shutil.copy(path, f"{flat}/export-{i}.parquet")

    publish(0)
    publish(1)
    base, ckpt = f"{tmp_out}/tables", f"{tmp_out}/ckpt"
    stream_exports_to_tables(spark, flat, base, ckpt, max_files_per_trigger=1)
    _exports(spark, [tuple(rows[2])]).coalesce(1).write.parquet(f"{landing}/part2")
    publish(2)
    stream_exports_to_tables(spark, flat, base, ckpt, max_files_per_trigger=1)
    streamed = sorted(tuple(r) for r in read_ingested_posts(spark, base).collect())
    batch = sorted(tuple(r) for r in ingest_exports(spark, feed, f"{tmp_out}/batch").collect())
    assert streamed == batch
    assert read_ingested_posts(spark, base).groupBy("export_id", "row_no").count().filter(F.col("count") > 1).count() == 0


def _tables(spark, base):
    reads = (read_ingested_posts, read_quarantine, read_daily_arrivals, current_posts)
    return [sorted((tuple(r) for r in read(spark, base).collect()), key=repr) for read in reads]


def test_tables_do_not_depend_on_the_order_of_batches(spark, feed, tmp_out):
    # One more made-up file: a later version of a post, between the two copies of a.csv.
    late = HEADER + "\n2,7/5/2008 1:2:3,11,2008-01-02,7,0,newer,b,c,,,,,,open\n\n"
    feed = feed.unionByName(_exports(spark, [(4, "d.csv", datetime.datetime(2010, 1, 2, 13), bytearray(late.encode()))]))
    ingest_exports(spark, feed, f"{tmp_out}/one", merge=True)
    expected = _tables(spark, f"{tmp_out}/one")
    assert {r[0]: r[-2] for r in expected[3]} == {1: 2, 2: 4}
    for k, order in enumerate([(3, 2, 4, 1), (4, 1, 3, 2)]):
        for batch, export_id in enumerate(order):
            ingest_batch(spark, feed.filter(F.col("export_id") == export_id), f"{tmp_out}/{k}", batch, merge=True)
        assert _tables(spark, f"{tmp_out}/{k}") == expected, order


def test_a_crash_before_the_commit_leaves_no_trace(spark, feed, tmp_out, monkeypatch):
    from postlens.plans import export_ingest

    ingest_batch(spark, feed.filter("export_id = 1"), tmp_out, 1, merge=True)
    before = _tables(spark, tmp_out)
    real = export_ingest._merged
    monkeypatch.setattr(export_ingest, "_merged", lambda *a: (_ for _ in ()).throw(RuntimeError("lost")))
    with pytest.raises(RuntimeError, match="lost"):
        ingest_batch(spark, feed, tmp_out, 2, merge=True)
    assert _tables(spark, tmp_out) == before
    monkeypatch.setattr(export_ingest, "_merged", real)
    ingest_batch(spark, feed, tmp_out, 2, merge=True)
    ingest_exports(spark, feed, f"{tmp_out}/one", merge=True)
    assert _tables(spark, tmp_out) == _tables(spark, f"{tmp_out}/one")


def test_long_files_are_passed_on_in_parts(monkeypatch):
    monkeypatch.setattr(exports, "HELD_CHARS", 500)
    rows = [[str(i), "a\r\nb \r c" if i % 7 == 0 else "\u00e9" * 9] for i in range(100)]  # made up
    text = "PostId,Title\r\n" + "".join(f'{i},"{t}"\r\n' for i, t in rows)
    batch = pd.DataFrame({"export_id": [1, 2, 3], "payload": [text.encode(), b"", text.encode()]})
    parts = list(exports._tokenize_batches(iter([batch])))
    assert len(parts) > 5 and max(map(len, parts)) < 50
    found = pd.concat(parts)
    header = ["PostId", "Title"]
    for export_id in (1, 3):
        one = found[found["export_id"] == export_id]
        assert one["fields"].tolist() == [header, *rows] and one["row_no"].tolist() == list(range(101))
        assert all(h == header for h in one["header"])
    assert found[found["export_id"] == 2]["fields"].tolist() == [[]]
