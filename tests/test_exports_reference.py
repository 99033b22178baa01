"""The export decoder against a plain-Python reading of the same files,
done file by file in the test, on the small tables and the odd copy. Both
split records with the standard library CSV reader; the binding by header
name, the typing, the rejection reasons and the resend rule are written
again here, independently."""

from __future__ import annotations

import csv
import io
import os
import re

import pyarrow.parquet as pq
import pytest

from postlens.plans.export_ingest import ingest_exports, read_quarantine
from postlens.schema import NUMERIC_POST_COLUMNS, POSTS_SCHEMA
from postlens.sources.tables import read_post_exports

LONGS = {f.name for f in POSTS_SCHEMA.fields if f.dataType.typeName() == "long"}
DOUBLES = {f.name for f in POSTS_SCHEMA.fields if f.dataType.typeName() == "double"}
NUMBER = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
INTEGER = re.compile(r"^\s*[+-]?[0-9]+\s*$")


def _decode(payload: bytes) -> str:
    out, i = [], 0
    while i < len(payload):
        try:
            out.append(payload[i:].decode("utf-8"))
            break
        except UnicodeDecodeError as err:
            out.append(payload[i : i + err.start].decode("utf-8"))
            out.append("\ufffd" * (err.end - err.start))
            i += err.end
    return "".join(out)


def _expected(folder):
    table = pq.read_table(os.path.join(folder, "post_exports.parquet")).to_pylist()
    table.sort(key=lambda r: (r["arrived_at"], r["export_id"]))
    seen, accepted, rejected = set(), {}, {}
    for row in table:
        key = (row["file_name"], bytes(row["payload"]))
        if key in seen:
            continue
        seen.add(key)
        records = [r for r in csv.reader(io.StringIO(_decode(bytes(row["payload"])), newline="")) if r]
        header = records[0]
        for no, rec in enumerate(records[1:], start=1):
            ident = (row["export_id"], no)
            if len(rec) != len(header):
                rejected[ident] = "field_count"
                continue
            values = {}
            for name in POSTS_SCHEMA.fieldNames():
                v = rec[header.index(name)] if name in header else ""
                values[name] = None if v == "" else v
            bad = False
            for name in NUMERIC_POST_COLUMNS:
                v = values[name]
                if v is None:
                    continue
                ok = INTEGER.match(v) if name in LONGS else NUMBER.match(v)
                bad = bad or not ok
            if bad:
                rejected[ident] = "bad_number"
                continue
            for name in LONGS:
                values[name] = None if values[name] is None else int(values[name])
            for name in DOUBLES:
                values[name] = None if values[name] is None else float(values[name])
            accepted[ident] = tuple(values[c] for c in POSTS_SCHEMA.fieldNames())
    return accepted, rejected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_matches_plain_reading(spark, data_dir, tmp_out, folder):
    root = os.path.join(data_dir, folder)
    want_accepted, want_rejected = _expected(root)
    got = ingest_exports(spark, read_post_exports(spark, root), tmp_out).collect()
    got_accepted = {(r.export_id, r.row_no): tuple(r)[2:] for r in got}
    got_rejected = {(r.export_id, r.row_no): r.reason for r in read_quarantine(spark, tmp_out).collect()}
    assert got_rejected == want_rejected
    assert set(got_accepted) == set(want_accepted)
    for key, values in want_accepted.items():
        assert got_accepted[key] == values, key
