"""Numbers, dates, records and visible text at the edge of what counts as one."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from postlens.functions.dates import hours_between, parse_any_date
from postlens.plans.pages import page_fetch_report
from postlens.sources.exports import bind_records, column_type_profile, tokenize_exports
from postlens.sources.html_tables import html_table_cells
from postlens.streaming.jobs import _stream_source


def exports(spark, *payloads: bytes):
    at = dt.datetime(2012, 1, 1)
    rows = [(i, f"{i}.csv", at, bytearray(p)) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "export_id long, file_name string, arrived_at timestamp, payload binary")


def test_only_plain_decimals_are_numbers(spark):
    # Made-up export records, most with a value that casts would accept.
    values = ["12", "1.5e2", "12d", "7f", "0x1p3", "NaN"]
    text = "PostId,ReputationAtPostCreation\n" + "".join(f"1,{v}\n" for v in values)
    bound = bind_records(tokenize_exports(exports(spark, text.encode())))
    assert {r.row_no for r in bound.filter("reason is null").collect()} == {1, 2}


def test_a_lone_carriage_return_and_a_long_body_stay_in_their_field(spark):
    body = "x" * 1_000_000  # made up: longer than the csv module's usual limit
    text = f"PostId,Title,BodyMarkdown\r\n1,ab\rcd,{body}\r\n"
    row = bind_records(tokenize_exports(exports(spark, text.encode()))).collect()
    assert [(r.Title, r.BodyMarkdown == body, r.reason) for r in row] == [("ab\rcd", True, None)]


def test_columns_of_files_without_records_are_profiled(spark):
    found = column_type_profile(exports(spark, b"a,b\n1,x\n", b"only\n")).collect()
    assert {r.column_name: r.inferred_type for r in found} == {"a": "long", "b": "string", "only": "string"}


def test_dates_fit_the_whole_text(spark):
    rows = [("3/1/2012 01:00:00\n",), ("2012-03-01\n",), ("2012-03-01 01:00:00\n",)]
    assert spark.createDataFrame(rows, "t string").filter(parse_any_date("t").isNotNull()).count() == 0


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_time_differences_ignore_the_session_time_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        late, early = (parse_any_date(F.lit(f"2012-03-11 {t}:30:00")) for t in ("03", "01"))
        assert spark.range(1).select(hours_between(late, early)).first()[0] == 2.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_style_sheets_are_not_visible_and_empty_tables_have_no_rows(spark):
    html = "<table></table><table></table><table><tr><td><style>.a{}</style>seen</td></tr></table>"
    pages = spark.createDataFrame([(1, 200, html)], "page_id long, http_status int, html string")
    assert [r.value for r in html_table_cells(pages).collect()] == ["seen"]
    assert page_fetch_report(pages).first().comparison_rows == 0


def test_streams_watch_a_table_stored_as_files_in_a_folder(spark, tmp_path):
    spark.range(9).repartition(3).write.parquet(f"{tmp_path}/posts.parquet")
    assert _stream_source(spark, str(tmp_path), "posts") == (f"{tmp_path}/posts.parquet", "*.parquet")
