"""Many CSV files as one table, exact file counts, and the profile from CSV
to CSV."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from compare import normalized
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.plans.csv_exchange import posts_csv_partitioned
from postlens.plans.csv_profile import csv_status_profile
from postlens.plans.languages import prepare_languages
from postlens.plans.post_quality import post_date_violations
from postlens.plans.status_profiles import status_profile
from postlens.schema import POSTS_SCHEMA
from postlens.sources.csv_files import WRITE_OPTIONS, csv_scan_files, csv_scan_glob, csv_scan_typed
from postlens.sources.html_tables import html_table_cells
from postlens.sources.tables import read_language_table, read_posts
from postlens.sources.versions import current_version


def write(folder, **files):
    for name, text in files.items():
        with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8", newline="") as f:
            f.write(text)


def test_each_file_is_bound_by_its_own_header(spark, tmp_out):
    # Files made up for this test.
    write(tmp_out, a="k,v,w\nx,1,2.5\n", b='w,k\n3,"y, ""q"""\n', c="v,k,w\n12d,z,\n7,,1e3\n", d="k,v,w\n")
    rows = sorted(tuple(r) for r in csv_scan_files(spark, tmp_out).select("k", "v", "w").fillna("-").collect())
    assert rows == [("-", "7", "1e3"), ("x", "1", "2.5"), ('y, "q"', "-", "3"), ("z", "12d", "-")]
    schema = T.StructType([T.StructField("v", T.DoubleType()), T.StructField("k", T.StringType())])
    typed = {r.k: r.v for r in csv_scan_typed(spark, f"{tmp_out}/*.csv", schema).collect()}
    assert typed == {"x": 1.0, 'y, "q"': None, "z": None, None: 7.0}


def test_types_fit_the_values_of_all_files(spark, tmp_out):
    write(tmp_out, a="i,d,s,n\n1,2,x,\n", b="d,i,n,s\n2.5,-3,,4\n")
    found = csv_scan_glob(spark, tmp_out)
    assert dict(found.dtypes) == {"i": "bigint", "d": "double", "s": "string", "n": "string"}
    assert sorted(r.d for r in found.collect()) == [2.0, 2.5]
    assert dict(csv_scan_glob(spark, tmp_out, {"i": "double"}).dtypes)["i"] == "double"


@pytest.mark.parametrize("rows", [0, 3])
def test_small_tables_still_give_every_file(spark, data_dir, tmp_out, rows):
    posts = read_posts(spark, f"{data_dir}/sf0.001").limit(rows)
    counts = posts_csv_partitioned(spark, posts, f"{tmp_out}/p", n=8).collect()
    assert sorted(r.file_no for r in counts) == list(range(8)) and sum(r.rows for r in counts) == rows
    files = [f for f in os.listdir(f"{tmp_out}/p") if f.endswith(".csv")]
    assert len(files) == 8
    for name in files:
        with open(f"{tmp_out}/p/{name}", encoding="utf-8") as f:
            assert f.readline().replace('"', "").startswith("PostId,")


def test_parts_of_a_table_are_written_as_they_are_read(spark, tmp_out):
    # Made-up posts whose texts look like the start of a record.
    texts = ['a\n"7","b"', '\n7,"', '"\n"-8"\r\n9', '""\n""1"",', None, '\n"']
    for owner in range(6):
        rows = [tuple([i, None, owner, None, 1.0, 2.0, t, t, *[None] * 6, t]) for i, t in enumerate(texts * (owner + 1), -3)]
        spark.createDataFrame(rows, POSTS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_out}/posts")
    posts = spark.read.parquet(f"{tmp_out}/posts")
    counts = posts_csv_partitioned(spark, posts, f"{tmp_out}/p", n=3).collect()
    back = csv_scan_files(spark, f"{tmp_out}/p").withColumn("file", F.col("_metadata.file_name")).collect()
    assert sorted(r.rows for r in counts) == sorted(Counter(r.file for r in back).values()) and len(back) == 6 * 21
    assert len({(r.OwnerUserId, r.file) for r in back}) == 6
    nameless = spark.createDataFrame([tuple([None] * 14 + ["open"])] * 5, POSTS_SCHEMA)
    assert sum(r.rows for r in posts_csv_partitioned(spark, nameless, f"{tmp_out}/q", n=2).collect()) == 5


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_profile_from_csv_to_csv(spark, data_dir, tmp_out, folder):
    root = f"{data_dir}/{folder}"
    posts, languages = read_posts(spark, root), read_language_table(spark, root)
    for k, columns in enumerate([posts.columns, posts.columns[::-1]]):
        posts.filter(posts["PostId"] % 2 == k).select(columns).write.options(**WRITE_OPTIONS).csv(f"{tmp_out}/posts/{k}")
    languages.write.options(**WRITE_OPTIONS).csv(f"{tmp_out}/languages")
    with open(f"{tmp_out}/posts/0/broken.csv", "w", encoding="utf-8") as f:
        f.write("PostId,ReputationAtPostCreation,OpenStatus\n1,many,open\n2,3\n")
    out = f"{tmp_out}/profile"
    first = csv_status_profile(spark, f"{tmp_out}/posts/*", f"{tmp_out}/languages", out)
    # An empty text reads back as null.
    expected = status_profile(posts.replace("", None), prepare_languages(languages.replace("", None)))
    assert normalized(map(tuple, first.collect())) == normalized(map(tuple, expected.collect()))
    before = current_version(spark, out)
    csv_status_profile(spark, f"{tmp_out}/posts/*", f"{tmp_out}/languages", out)
    after = current_version(spark, out)
    assert after != before and len([f for f in os.listdir(after) if f.endswith(".csv")]) == 1


def test_strict_dates_fail_any_action(spark):
    rows = [tuple([1, "02/30/2010 00:00:00"] + [None] * 13)]
    posts = spark.createDataFrame(rows, POSTS_SCHEMA)
    assert post_date_violations(posts).count() == 1
    with pytest.raises(Exception, match="invalid post creation date"):
        post_date_violations(posts, strict=True).count()
    assert post_date_violations(posts.limit(0), strict=True).count() == 0


def test_text_of_a_table_within_a_cell(spark):
    # A page made up for this test.
    html = "<table><tr><td>a <table><tr><td>b\xa0</td></tr></table> c</td></tr></table>"
    pages = spark.createDataFrame([(1, html)], "page_id long, html string")
    cells = {(r.table_idx, r.value) for r in html_table_cells(pages).collect()}
    assert cells == {(0, "a b\xa0 c"), (1, "b\xa0")}
