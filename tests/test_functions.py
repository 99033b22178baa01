"""Edge cases of the scalar functions and table operators."""

from __future__ import annotations

import datetime
import math

from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.functions.dates import parse_any_date, parse_mdy_strict, try_parse_mdy
from postlens.functions.text import count_words, regex_flag, replace_crlf, title_terms
from postlens.operators.aggregates import (
    dedupe_keep_last,
    finalize_summary,
    group_mean_zero_default,
    group_sum,
    group_summary,
    merge_summaries,
)
from postlens.operators.cleaning import fill_null_constant, fill_null_min, replace_values
from postlens.operators.joins import left_join


def _one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_count_words_splits_on_single_spaces_only(spark):
    df = _one_col(spark, ["a b", "a  b", " a ", "", "a\nb\tc", None, "a b"])
    got = [r[0] for r in df.select(count_words("v")).collect()]
    assert got == [2, 3, 3, 1, 1, None, 1]


def test_count_words_equals_split_on_space(spark):
    texts = ["", "x", "  ", "a b  c", " lead", "trail ", "é ü 😀 z"]
    df = _one_col(spark, texts)
    got = [r[0] for r in df.select(count_words("v")).collect()]
    assert got == [len(t.split(" ")) for t in texts]


def test_replace_crlf_left_to_right(spark):
    df = _one_col(spark, ["a\r\nb", "a\r\r\n", "a\rb\nc", None, "\r\n\r\n"])
    got = [r[0] for r in df.select(replace_crlf("v")).collect()]
    assert got == ["a b", "a\r ", "a\rb\nc", None, "  "]


def test_parse_month_day_year(spark):
    df = _one_col(
        spark,
        [
            "07/31/2008 21:42:52",
            "7/4/2008 1:2:3",
            "03/11/2012 02:30:00",
            "02/30/2012 00:00:00",
            "2008-07-31",
            "",
            None,
            "12/31/2008 23:59:60",
            "7/4/08 1:2:3",
        ],
    )
    rows = df.select(try_parse_mdy("v").alias("t"), F.hour(try_parse_mdy("v")).alias("h")).collect()
    assert [r.h for r in rows] == [21, 1, 2, None, None, None, None, None, None]
    assert rows[2].t == datetime.datetime(2012, 3, 11, 2, 30)
    assert df.select(try_parse_mdy("v")).schema.fields[0].dataType == T.TimestampNTZType()


def test_parse_strict_raises_on_bad_text(spark):
    import pytest

    ok = _one_col(spark, ["7/4/2008 1:2:3", None])
    assert ok.select(parse_mdy_strict("v")).count() == 2
    bad = _one_col(spark, ["02/30/2012 00:00:00"])
    with pytest.raises(Exception):
        bad.select(parse_mdy_strict("v")).collect()


def test_parse_any_date(spark):
    df = _one_col(spark, ["2008-07-31", "7/4/2008 1:2:3", "2008-07-31 10:11:12", "31.07.2008", "", None, "2008-7-31"])
    got = [r[0] for r in df.select(parse_any_date("v")).collect()]
    assert got == [
        datetime.datetime(2008, 7, 31),
        datetime.datetime(2008, 7, 4, 1, 2, 3),
        datetime.datetime(2008, 7, 31, 10, 11, 12),
        None,
        None,
        None,
        None,
    ]


def test_regex_flag_yes_pattern(spark):
    df = _one_col(spark, ["Yes", "Yes[3]", "Yet", "yes", "No", "Partial", None, "Yes&#91;2&#93;"])
    assert [r[0] for r in df.select(regex_flag("v")).collect()] == [1, 1, 1, 0, 0, 0, 0, 1]


def test_title_terms(spark):
    df = _one_col(spark, ['Why "Foo", bar\\ baz42 ÉTÉ?', ""])
    got = [r[0] for r in df.select(title_terms("v")).collect()]
    assert got == [["why", "foo", "bar", "baz42", "été"], []]


def test_fill_null_constant_by_type(spark):
    schema = "s string, l long, d double, t timestamp_ntz"
    df = spark.createDataFrame([(None, None, float("nan"), None), ("", 5, 1.5, datetime.datetime(2008, 1, 1))], schema)
    rows = fill_null_constant(df).collect()
    assert tuple(rows[0]) == ("0", 0, 0.0, None)
    assert tuple(rows[1]) == ("", 5, 1.5, datetime.datetime(2008, 1, 1))


def test_fill_null_min_uses_whole_column(spark):
    df = spark.createDataFrame([(1, None), (2, 3.0), (3, 7.0)], "k int, v double")
    got = sorted(tuple(r) for r in fill_null_min(df, ["v"]).collect())
    assert got == [(1, 3.0), (2, 3.0), (3, 7.0)]


def test_replace_values_whole_cells_only(spark):
    df = spark.createDataFrame([("Yes", "No", "Yes[1]", None, "Yes ", 1)], "a string, b string, c string, d string, e string, n int")
    assert tuple(replace_values(df, {"Yes": "1", "No": "0"}).first()) == ("1", "0", "Yes[1]", None, "Yes ", 1)


def test_left_join_null_keys(spark):
    left = spark.createDataFrame([(1, None), (2, "a")], "id int, k string")
    right = spark.createDataFrame([(None, 10), ("a", 20)], "key string, v int")
    plain = sorted(tuple(r) for r in left_join(left, right, "k", "key").select("id", "v").collect())
    assert plain == [(1, None), (2, 20)]
    safe = sorted(tuple(r) for r in left_join(left, right, "k", "key", null_safe=True).select("id", "v").collect())
    assert safe == [(1, 10), (2, 20)]


def test_mean_with_large_group_uses_64_bit_counts(spark):
    df = spark.range(40_000).select(F.lit("g").alias("k"), F.lit(1.0).alias("v"))
    assert group_mean_zero_default(df, ["k"], ["v"]).first()["v"] == 1.0


def test_group_sum_of_only_nulls_is_zero(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", 2.0)], "k string, v double")
    assert sorted(tuple(r) for r in group_sum(df, "k", "v").collect()) == [("a", 0.0), ("b", 2.0)]


def test_merged_summaries_equal_whole(spark):
    df = spark.createDataFrame(
        [("x", 1.0), ("x", None), ("y", 4.0), (None, 2.0), ("x", 5.0), ("y", float("nan"))], "k string, v double"
    )
    whole = finalize_summary(group_summary(df, ["k"], ["v"]), ["k"], ["v"])
    a, b = df.limit(3), df.subtract(df.limit(3))
    parts = merge_summaries([group_summary(a, ["k"], ["v"]), group_summary(b, ["k"], ["v"])], ["k"])
    merged = finalize_summary(parts, ["k"], ["v"])
    direct = group_mean_zero_default(df, ["k"], ["v"])
    def key(r):
        return (r[0] is None, r[0] or "")

    w = sorted(whole.collect(), key=key)
    m = sorted(merged.collect(), key=key)
    d = sorted(direct.collect(), key=key)
    for x, y, z in zip(w, m, d):
        assert x[0] == y[0] == z[0]
        assert math.isclose(x[1], y[1]) and math.isclose(x[1], z[1])


def test_dedupe_keep_last(spark):
    df = spark.createDataFrame([("c", 1, 1), ("c", 2, 0), ("r", 0, 1), (None, 3, 3)], "name string, pos long, f int")
    got = sorted(tuple(r) for r in dedupe_keep_last(df, "name", "pos").collect())
    assert got == [("c", 2, 0), ("r", 0, 1)]
