"""Values at and beyond the limits of the parsers underneath, with expected results written by hand."""

import datetime as dt
import json
import tempfile

import pandas as pd
import pytest

from recordflow.functions import html
from recordflow.functions.payload import csv_records, decode_json, parse_deep
from recordflow.operators import customers, fleet
from recordflow.sources.files import csv_export, csv_scan


def test_json_of_any_size_is_accepted():
    assert decode_json(b"1" * 5000)[0]
    deep = b"[" * 100_000 + b"1" + b"]" * 100_000
    assert decode_json(deep)[0] and not decode_json(deep[:-1])[0] and not decode_json(deep + b"]")[0]


@pytest.mark.parametrize("text", [
    '{"a": [1, 2.5, -0, 1e3, {"b": null}], "a ": "x\\n\\u00e9", "c": {}, "d": []}', " [true, false, NaN, -Infinity] ", '"x"', "-1", "{}", "[[]]",
    '{"a": 1, "a": 2}', "", "[", "[1,]", "[1 2]", "{1: 2}", '{"a" 1}', '{"a": 1,}', "01", "1.", "tru", "nulls", '"a', "[1]]", '{"a": 1} x', "'a'",
    '"\t"', "-", "[,1]", "١"])
def test_the_deep_parser_agrees_with_the_standard_one(text):
    try:
        expected = repr(json.loads(text))
    except ValueError:
        with pytest.raises(ValueError):
            parse_deep(text)
    else:
        assert repr(parse_deep(text)) == expected


def test_csv_fields_of_any_length_and_a_byte_order_mark():
    long = "x" * 200_000
    assert csv_records(f'﻿CID,Status\n1,"{long}"\n'.encode()) == [{"CID": "1", "Status": long}]
    assert csv_records(b'CID,Status\n1,"' + b"a,b\n" * 50_000)[0]["CID"] == "1"


def test_unknown_declarations_do_not_end_a_page():
    root = html.parse("<p>a</p><![foo]><table><tr><td>b</td></tr></table><![ x><p>c</p><![endif]-->d<![")
    assert html.table_rows(root) == [(0, 0, ["b"])]
    assert html.visible_text(root).startswith("abcd")


def test_csv_exports_keep_empty_text_apart_from_null(spark):
    rows = [(1, "", "a"), (2, None, ""), (3, '"', "x\ny"), (4, " ", None), (5, '""', "\\"), (6, "a,b", '"\n"')]
    out = f"{tempfile.mkdtemp(prefix='csv-')}/t.csv"
    df = spark.createDataFrame(rows, "id long, a string, b string")
    csv_export(df, out)
    assert sorted(map(tuple, csv_scan(spark, out, df.schema).collect())) == rows


# Made-up uptime lines with one, two, three and no load averages.
UPTIMES = {
    "a": (" 10:00:00 up 1 day,  2:03,  1 user,  load average: 0.5, 0.4, 0.3", (1563, 0.5, 0.4, 0.3)),
    "b": ("up 5 min,  1 user,  load average: 0.5, 0.4", (5, 0.5, 0.4, None)),
    "c": ("up 5 min,  1 user,  load average: 1.25", (5, 1.25, None, None)),
    "d": ("up 5 min,  1 user", (5, None, None, None)),
}


def test_load_averages_that_are_there_are_kept(spark):
    at = dt.datetime(2024, 1, 1)
    snaps = spark.createDataFrame([(h, at, u) for h, (u, _) in UPTIMES.items()], "host string, collected_at timestamp_ntz, uptime string")
    assert {r[0]: tuple(r)[1:] for r in fleet.uptime_and_load(snaps).collect()} == {h: e for h, (_, e) in UPTIMES.items()}


def test_digits_followed_by_a_line_break_are_no_number(spark):
    links = customers.customer_policy_links(
        spark.createDataFrame([(1, "u", "[12\n,13]")], "rec_id long, UID string, PIDs string"),
        spark.createDataFrame([(12,), (13,)], "PID long")).collect()
    assert sorted((r.item_no, r.PID, r.known) for r in links) == [(1, None, False), (2, 13, True)]
    from pyspark.sql import functions as F

    values = spark.createDataFrame([("87%",), ("87\n",), ("-",)], "p string").select(fleet.percent(F.col("p"))).collect()
    assert [r[0] for r in values] == [87, None, None]


def test_process_walks_with_loops_and_long_chains():
    chain = 20_000
    pids = list(range(1, chain + 1)) + [90_001, 90_002, 90_003, 90_004, 90_005]
    parents = [0, *range(1, chain)] + [90_002, 90_003, 90_001, 90_001, 90_005]
    got = fleet._walk_tree(pd.DataFrame({"host": "h", "pid": pids, "ppid": parents})).set_index("pid")
    assert got.loc[chain, ["depth", "root_pid"]].tolist() == [chain - 1, 1]
    # Two steps lead from 90001 to 90003, whose parent is 90001 again.
    assert got.loc[90_001, ["depth", "root_pid"]].tolist() == [2, 90_003]
    assert got.loc[90_004, ["depth", "root_pid"]].tolist() == [3, 90_003]
    assert got.loc[90_005, ["depth", "root_pid"]].tolist() == [0, 90_005]
