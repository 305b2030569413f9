"""The landing zone's intake against the single operators, and on made-up files."""

import base64
import datetime as dt
import os
import tempfile
from collections import Counter

import pytest

from recordflow.operators import landing
from recordflow.operators import payloads as ops
from recordflow.operators.web import html_pages, html_table_rows
from recordflow.plans import payloads
from recordflow.session import ship_package

HEADER = b"CID,Status,CAmt,EID,HEID,UID,PID,created_on,updated_on\r\n"
LINE = b"1,Approved,2.50,3,4,5,6,2024-01-01 00:00:00,2024-01-02 00:00:00\r\n"


def armoured(data: bytes) -> bytes:
    return b"-----BEGIN CERTIFICATE-----\n" + base64.b64encode(data) + b"\n-----END CERTIFICATE-----\n"


def landed(spark, files, first_id=1):
    """Files made up for the test, landing a minute apart."""
    rows = [(first_id + i, path, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=first_id + i), len(content), bytearray(content))
            for i, (path, content) in enumerate(files)]
    return spark.createDataFrame(rows, "file_id bigint, path string, landed_at timestamp_ntz, length bigint, content binary")


def report(df):
    return {r.file_id: (r.kind, r.outcome, r.n_records) for r in df.collect()}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_intake_agrees_with_the_single_operators(spark, data_root, tables):
    data = os.path.join(data_root, tables)
    if not os.path.exists(data):
        pytest.skip("no such tables")
    ship_package(spark)
    files = spark.read.parquet(f"{data}/landed_files.parquet")
    kept = {r.file_id for r in ops.landed_file_dedup(files).collect()}
    accepted = {r.file_id for r in ops.json_validate(files).where("status = 200").collect()}
    decoded = {r.file_id for r in ops.armor_decode(files).where("ok").collect()}
    rows = Counter(r.page_id for r in html_table_rows(html_pages(files)).select("page_id").collect())
    plain = ops.export_contents(files).select("file_id", "content")
    rows.update(r.file_id for r in ops.export_lines(plain).select("file_id").collect())
    expected = {}
    for r in files.select("file_id", "path").collect():
        end = r.path.rsplit(".", 1)[1]
        kind = {"html": "page", "json": "forecast", "csv": "export", "enc": "armoured_export"}[end]
        usable = r.file_id in accepted if end == "json" else r.file_id in decoded if end == "enc" else True
        outcome = "duplicate" if r.file_id not in kept else "loaded" if usable else "rejected"
        expected[r.file_id] = (kind, outcome, 0 if outcome != "loaded" else 1 if end == "json" else rows[r.file_id])
    assert report(payloads.landing_zone_run(spark, data)) == expected
    assert report(payloads.landing_zone_run(spark, data)) == expected


def test_one_bad_file_stops_nothing(spark):
    ship_package(spark)
    files = [
        ("a.csv", HEADER + LINE), ("b.enc", armoured(HEADER + LINE + b"\r\n" + LINE)), ("c.csv", b"CID,Status\n1,Approved\n"),
        ("d.csv", HEADER + b"\xff\xfe"), ("e.enc", b"no armour"), ("f.enc", armoured(b"\xff")), ("g.json", b"{"), ("h.json", b" null "),
        ("i.html", b"<table><tr><td>1<tr><td>2</table>"), ("j.html", b""), ("k.HTML", b"<table>"), ("l.csv", b""), ("m.csv", HEADER),
        ("a.csv", HEADER + LINE),
    ]
    target = tempfile.mkdtemp(prefix="landing-")
    got = report(landing.take_in(spark, landed(spark, files), target))
    assert got == {
        1: ("export", "loaded", 1), 2: ("armoured_export", "loaded", 2), 3: ("export", "rejected", 0), 4: ("export", "rejected", 0),
        5: ("armoured_export", "rejected", 0), 6: ("armoured_export", "rejected", 0), 7: ("forecast", "rejected", 0),
        8: ("forecast", "loaded", 1), 9: ("page", "loaded", 2), 10: ("page", "loaded", 0), 11: ("other", "rejected", 0),
        12: ("export", "rejected", 0), 13: ("export", "loaded", 0), 14: ("export", "duplicate", 0),
    }
    reasons = {r.file_id: r.reason for r in spark.read.parquet(f"{target}/quarantine/*").collect()}
    assert reasons == {3: "missing_columns", 4: "not_utf8", 5: "bad_armour", 6: "not_utf8", 7: "bad_json", 11: "unknown_kind", 12: "missing_columns"}


def test_later_files_are_added_and_none_is_loaded_twice(spark):
    ship_package(spark)
    files = [("a.csv", HEADER + LINE), ("b.json", b"1"), ("c.html", b"<table><tr><td>x</table>"), ("a.csv", HEADER + LINE), ("d.json", b"")]
    target = tempfile.mkdtemp(prefix="landing-")
    everything = landed(spark, files)
    # The copy that landed last arrives first.
    landing.take_in(spark, everything.where("file_id >= 3"), target)
    got = report(landing.take_in(spark, everything, target))
    assert got == report(landing.take_in(spark, everything, tempfile.mkdtemp(prefix="landing-")))
    assert got[1] == ("export", "loaded", 1) and got[4] == ("export", "duplicate", 0)
    landing.take_in(spark, everything, target)
    assert spark.read.parquet(f"{target}/claims/*").count() == 1
    assert spark.read.parquet(f"{target}/page_rows/*").count() == 1
    assert report(landing.take_in(spark, everything.limit(0), tempfile.mkdtemp(prefix="landing-"))) == {}
