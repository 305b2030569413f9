"""Claim exports received as files, settlement tables off web pages, and the pseudonymous release, against plain Python."""

import base64
import csv
import datetime as dt
import io
import os
import re
import tempfile
from collections import defaultdict

import duckdb
import pytest

from recordflow.functions import html
from recordflow.operators import payloads as ops
from recordflow.operators import pseudonyms
from recordflow.operators.claims import current_claims
from recordflow.operators.settlements import insurer_settlement_ratios, settlement_records
from recordflow.plans import claims, payloads, web
from recordflow.session import ship_package
from tests.oracle import rows_of_spark

FILES = "file_id long, path string, landed_at timestamp_ntz, length long, content binary"
FIELDS = ["CID", "Status", "CAmt", "EID", "HEID", "UID", "PID", "created_on", "updated_on"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def landed(folder):
    return duckdb.sql(f"SELECT file_id, path, landed_at, content FROM read_parquet('{folder}/landed_files.parquet')").fetchall()


def plain_bytes(path, content):
    if path.endswith(".csv"):
        return content
    lines = content.decode("utf-8", "replace").replace("\r\n", "\n").split("\n")
    if ops.BEGIN not in lines or ops.END not in lines[lines.index(ops.BEGIN):]:
        return None
    begin = lines.index(ops.BEGIN)
    body = re.sub(r"[ \t\r\n]", "", "".join(lines[begin + 1:lines.index(ops.END, begin)]))
    return base64.b64decode(body) if re.fullmatch(r"(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?", body) else None


def typed(name, text):
    if not text:
        return None
    if name == "Status":
        return text
    return float(text) if name == "CAmt" else dt.datetime.fromisoformat(text) if name.endswith("_on") else int(text)


def low(values):
    return [(v is not None, 0 if v is None else v) for v in values]


def merged(files):
    best = {}
    for file_id, path, landed_at, content in files:
        raw = plain_bytes(path, content) if path.endswith((".csv", ".enc")) else None
        for rec in csv.DictReader(io.StringIO(raw.decode(), newline="")) if raw else []:
            row = {k: typed(k, rec[k]) for k in FIELDS}
            rank = low([row["updated_on"], landed_at, file_id, *[row[k] for k in FIELDS[1:8]]])
            if row["CID"] is not None and (row["CID"] not in best or rank > best[row["CID"]][0]):
                best[row["CID"]] = (rank, (*row.values(), file_id))
    return sorted(r for _, r in best.values())


def key(rows):
    return sorted(map(tuple, rows), key=lambda r: r[0])


def test_merged_exports_match_plain_python(spark, folder):
    found = payloads.landed_exports_load(spark, folder)
    assert key(found.collect()) == merged(landed(folder))
    assert key(payloads.landed_exports_load(spark, folder).collect()) == merged(landed(folder))  # nothing new


def test_any_split_of_the_files_gives_the_same_table(spark, data_root):
    folder = f"{data_root}/sf0.01"
    ship_package(spark)
    files, target = spark.read.parquet(f"{folder}/landed_files.parquet"), tempfile.mkdtemp(prefix="exports-")
    for part in (2, 0, 1, 0):
        found = ops.load_exports(spark, files.where(f"file_id % 3 = {part}"), target)
    assert key(found.collect()) == merged(landed(folder))
    bad = {i for i, p, _, c in landed(folder) if p.endswith(".enc") and plain_bytes(p, c) is None}
    kept = ops.read_latest(spark, f"{target}/quarantine").collect()
    assert bad and sorted(r.file_id for r in kept) == sorted(bad)


def test_one_bad_file_stops_nothing(spark):
    # Made-up exports: the same lines plain and armoured, and files that can't be read.
    ship_package(spark)
    body = ("CID,Status,CAmt,EID,HEID,UID,PID,created_on,updated_on\r\n1,Approved,2.5,,,7,,2024-01-01 00:00:00,2024-01-02 00:00:00.000001\r\n"
            ',Approved,1,,,7,,,\r\n2,"a ""b""\r\nc",x,,,7,,,\r\n').encode()
    armour = f"{ops.BEGIN}\n{base64.b64encode(body).decode()}\n{ops.END}\n".encode()
    when = dt.datetime(2024, 1, 3)
    files = [(1, "a.csv", when, body), (2, "b.enc", when, armour), (3, "c.enc", when, b"no armour"), (4, "d.enc", when, armour.replace(b"==", b"=")[:-40]),
             (5, "e.csv", when, b"\xff\x00\n\xfe"), (6, "f.csv", when, b""), (7, "g.html", when, body)]
    rows = spark.createDataFrame([(i, p, t, len(c), bytearray(c)) for i, p, t, c in files], FILES)
    target = tempfile.mkdtemp(prefix="exports-")
    found = key(ops.load_exports(spark, rows, target).collect())
    assert found == [
        (1, "Approved", 2.5, None, None, 7, None, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2, 0, 0, 0, 1), 2),
        (2, 'a "b"\r\nc', None, None, None, 7, None, None, None, 2)]
    assert {r.file_id for r in ops.read_latest(spark, f"{target}/quarantine").collect()} == {3, 4}
    assert ops.load_exports(spark, rows.limit(0), tempfile.mkdtemp(prefix="exports-")).collect() == []


def settlement_rows(pages):
    """``(page, table, row, cells)`` of each record in a settlement table, and if it counts."""
    for page, content in pages:
        rows = html.table_rows(html.parse(html.decode_page(content)))
        settles = {t for t, r, cells in rows if r == 1 and cells[0].lower().endswith("insurer")}
        for t, r, cells in rows:
            if t in settles and r >= 3:
                plain = [re.sub(r"\*\Z", "", c) for c in cells]
                numbers = [plain[i].replace(",", "") for i in (1, 2, 4)] if len(cells) == 6 else []
                yield (page, t, r), plain[0], numbers, bool(numbers and plain[0] and all(re.fullmatch("[0-9]{1,15}", n) for n in numbers))


def test_settlement_ratios_match_plain_python(spark, folder):
    first = {}
    for file_id, path, landed_at, content in landed(folder):
        if path.endswith(".html"):
            first[path, content] = min(first.get((path, content), (landed_at, file_id)), (landed_at, file_id))
    records = list(settlement_rows((i, content) for (_, content), (_, i) in first.items()))
    sums = defaultdict(lambda: [0, 0, 0, 0])
    for _, insurer, numbers, counts in records:
        if counts:
            sums[insurer] = [a + b for a, b in zip(sums[insurer], [1, *map(int, numbers)])]
    expected = [(k, *v, 100 * v[2] / v[1] if v[1] else None) for k, v in sorted(sums.items())]
    assert expected and rows_of_spark(web.insurer_settlement_ratios(spark, folder).orderBy("insurer")) == sorted(expected, key=lambda r: repr(r[0]))
    unused = settlement_records(spark.read.parquet(f"{folder}/landed_files.parquet")).where("not counts")
    assert {(r.page_id, r.table_idx, r.row_idx) for r in unused.collect()} == {place for place, _, _, counts in records if not counts}


def test_odd_settlement_records(spark):
    # A made-up page: footnote marks, commas, missing cells, and a table of another kind.
    rows = [["Settlements"], ["Name of INSURER", "t", "p", "%", "r", "%"], ["", "1"], ["A*", "1,000*", "900", "", "100", ""], ["A", "0", "0", "", "0", ""],
            ["B", "0", "0", "-", "0", "-"], ["*", "1", "1", "", "0", ""], ["C", "1", "x", "", "0", ""], ["C", "1", "1", "", "0"], ["C", "1" * 16, "1", "", "0", ""]]

    def table(lines):
        return "<table>" + "".join("<tr>" + "".join(f"<td>{c}</td>" for c in line) + "</tr>" for line in lines) + "</table>"

    page = bytearray((table(rows) + table([["x"], ["Insurers"], ["y"], rows[3]])).encode())
    ship_package(spark)
    files = spark.createDataFrame([(i, "a.html", dt.datetime(2024, 1, i), len(page), page) for i in (1, 2)], FILES)
    records = settlement_records(files)
    assert sorted(map(tuple, insurer_settlement_ratios(records).collect())) == [("A", 2, 1000, 900, 100, 90.0), ("B", 1, 0, 0, 0, None)]
    assert {(r.page_id, r.table_idx, r.row_idx) for r in records.where("not counts").collect()} == {(1, 0, i) for i in (6, 7, 8, 9)}


def test_release_hides_customers(spark, folder):
    secret = "made up for this test"
    release = claims.pseudonymous_claims(spark, folder, secret)
    rows = {r.CID: r for r in release.collect()}
    current = {r.CID: r for r in current_claims(spark.read.parquet(f"{folder}/claims.parquet")).collect()}
    assert rows.keys() == current.keys()
    assert len({(rows[c].person, current[c].UID) for c in rows}) == len({r.person for r in rows.values()}) == len({r.UID for r in current.values()})
    assert all((r.Status, r.CAmt, r.HEID, r.created_on) == (current[c].Status, current[c].CAmt, current[c].HEID, current[c].created_on) for c, r in rows.items())

    latest = {}
    for uid, dob, changed, rec in duckdb.sql(f"SELECT UID, DOB, updated_on, rec_id FROM read_parquet('{folder}/customers.parquet')").fetchall():
        latest[uid] = max(latest.get(uid, ([], None)), (low([changed, rec]), dob), key=lambda v: v[0])

    def year(uid):
        parts = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})", latest.get(str(uid), (0, None))[1] or "", re.ASCII)
        try:
            return parts and dt.date(*map(int, parts.groups())).year
        except ValueError:
            return None

    assert {c: r.birth_year for c, r in rows.items()} == {c: year(r.UID) for c, r in current.items()}
    assert any(r.birth_year for r in rows.values())


def test_the_secret_decides_the_pseudonym_and_stays_hidden(spark):
    ship_package(spark)
    rows = spark.createDataFrame([(1,), (1,), (12,), (None,)], "u long")
    secret = "another made-up secret"
    named = rows.select(pseudonyms.pseudonym(rows.u, secret))
    first = [r[0] for r in named.collect()]
    assert first == [r[0] for r in rows.select(pseudonyms.pseudonym(rows.u, secret)).collect()] and first[0] == first[1]
    assert len(set(first)) == 3 and all(first)
    assert not set(first) & {r[0] for r in rows.select(pseudonyms.pseudonym(rows.u, secret + ".")).collect()}
    plan = named._jdf.queryExecution().toString() + named._jdf.queryExecution().logical().toJSON()
    assert secret not in plan
