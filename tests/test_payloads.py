import base64
import datetime as dt
import json

import pytest
from pyspark.sql import Row

from recordflow.functions import payload as p
from recordflow.operators import payloads as ops
from recordflow.operators import payloads_sql as sql
from recordflow.plans import payloads as plans
from recordflow.session import ship_package
from tests.oracle import assert_matches_sql, duck

T0 = dt.datetime(2024, 3, 2, 14, 5)


def _files(spark, items):
    ship_package(spark)
    rows = [Row(file_id=i, path=path, landed_at=T0, length=len(c), content=bytearray(c)) for i, (path, c) in enumerate(items)]
    return spark.createDataFrame(rows)


@pytest.mark.parametrize("job,query", [
    (plans.armor_encode, sql.ARMOR_ENCODE_SQL), (plans.landed_file_dedup, sql.LANDED_FILE_DEDUP_SQL),
])
def test_matches_reference_sql(spark, sf001, data_root, job, query):
    assert_matches_sql(job(spark, sf001), duck(sf001), query)
    assert_matches_sql(job(spark, f"{data_root}/odd"), duck(f"{data_root}/odd"), query)


def test_armor_round_trip_is_exact(spark):
    bodies = [b"", b"a", b"ab", b"abc", b"x" * 48, b"x" * 49, "café,\r\nz\r\n".encode(), bytes(range(256)) * 3]
    files = _files(spark, [(f"e/{i}.csv", b) for i, b in enumerate(bodies)])
    enc = files.join(ops.armor_encode(files), "file_id").select("file_id", "path", "landed_at", "length",
                                                                 ops.F.encode("armored", "UTF-8").alias("content"))
    enc = enc.withColumn("path", ops.F.regexp_replace("path", r"\.csv$", ".enc"))
    back = {r.file_id: (r.ok, bytes(r.content)) for r in ops.armor_decode(enc).collect()}
    assert back == {i: (True, b) for i, b in enumerate(bodies)}
    armored = {r.file_id: r.armored for r in ops.armor_encode(files).collect()}
    assert armored[0] == "-----BEGIN CERTIFICATE-----\n-----END CERTIFICATE-----\n"
    for i, b in enumerate(bodies):
        lines = armored[i].split("\n")
        assert all(len(x) <= 64 for x in lines[1:-2])
        assert "".join(lines[1:-2]) == base64.b64encode(b).decode()


def test_armor_decode_flags_malformed(spark):
    good = base64.b64encode(b"hello world").decode()
    items = [
        ("a.enc", f"-----BEGIN CERTIFICATE-----\r\n{good[:8]}\r\n{good[8:]}\r\n-----END CERTIFICATE-----\r\n".encode()),
        ("b.enc", f"-----BEGIN CERTIFIC*TE-----\n{good}\n-----END CERTIFICATE-----\n".encode()),
        ("c.enc", f"-----BEGIN CERTIFICATE-----\n{good[:-1]}*\n-----END CERTIFICATE-----\n".encode()),
        ("d.enc", f"-----BEGIN CERTIFICATE-----\n{good}\n".encode()),
        ("e.enc", f"-----BEGIN CERTIFICATE-----\n{good[:5]}\n-----END CERTIFICATE-----".encode()),
        ("f.enc", b"junk \xff\n-----BEGIN CERTIFICATE-----\n-----END CERTIFICATE-----\n"),
    ]
    got = {r.file_id: (r.ok, None if r.content is None else bytes(r.content)) for r in ops.armor_decode(_files(spark, items)).collect()}
    assert got == {0: (True, b"hello world"), 1: (False, None), 2: (False, None), 3: (False, None), 4: (False, None), 5: (True, b"")}


# Request bodies below are made up for the test.
BODIES = [
    b'{"hourly": {"temperature_2m": [1.5, 2, 3.25]}}',
    b'{"a": 1} x',
    b"",
    b"null",
    b'{"a": 1, "a": 2}',
    b'{"v": NaN, "w": -Infinity}',
    b'{"hourly": {"temperature_2m": [1]',
    b'{"t": "caf\xff"}',
    b'  [1, 2]  \n',
    b'{"hourly": {"temperature_2m": [9.0]}, "hourly": {"temperature_2m": [NaN, 7, true, "x", 1e400]}}',
]


def test_json_validate_follows_python_json(spark):
    files = _files(spark, [(f"f/{i}.json", b) for i, b in enumerate(BODIES)])
    got = {r.file_id: (r.status, r.data) for r in ops.json_validate(files).collect()}
    for i, b in enumerate(BODIES):
        try:
            json.loads(b.decode("utf-8"))
            expected = (200, b.decode("utf-8"))
        except (UnicodeDecodeError, ValueError):
            expected = (400, None)
        assert got[i] == expected, (i, b)
    assert got[1][0] == 400 and got[3][0] == 200 and got[4][0] == 200 and got[5][0] == 200


def test_forecast_picks_the_landing_hour(spark):
    series = [float(h) + 0.5 for h in range(24)]
    series[14] = 18.0
    items = [("f/0.json", json.dumps({"hourly": {"temperature_2m": series}}).encode()),
             ("f/1.json", json.dumps({"hourly": {"temperature_2m": series[:12]}}).encode()),
             ("f/2.json", BODIES[9]), ("f/3.json", b"{bad")]
    got = {r.file_id: (r.hour, r.temperature, r.label) for r in ops.forecast_at_hour(_files(spark, items)).collect()}
    assert got[0] == (14, 18.0, "18.0 Degrees")
    assert got[1] == (14, None, None)
    assert got[3] == (14, None, None)
    assert p.temperature_at({"hourly": {"temperature_2m": [float("nan"), 7, True]}}, 1) == 7.0
    assert p.temperature_at({"hourly": {"temperature_2m": [float("nan"), 7, True]}}, 2) is None
    assert p.degrees_label(21.7) == "21.7 Degrees"


def test_export_csv_scan_types_and_quotes(spark):
    body = (
        'Status,CID,CAmt,EID,HEID,UID,PID,created_on,updated_on\r\n'
        '"Under ""x"" Review",1,10.5,1000000000000001,3000000000000001,2000000000000001,7,'
        '2024-02-01 09:00:44.227718,2024-02-01 10:00:00.000001\r\n'
        '"two\r\nlines",2,,,3000000000000001,9007199254740993,,2024-02-01 09:00:00,\r\n'
        '\r\n'
    ).encode()
    rows = ops.export_csv_scan(_files(spark, [("x/a.csv", body), ("x/b.csv", body)])).collect()
    assert len(rows) == 4
    r = [x for x in rows if x.file_id == 0 and x.CID == 1][0]
    assert r.Status == 'Under "x" Review' and r.CAmt == 10.5 and r.PID == 7
    assert r.updated_on == dt.datetime(2024, 2, 1, 10, 0, 0, 1)
    r2 = [x for x in rows if x.file_id == 0 and x.CID == 2][0]
    assert r2.Status == "two\r\nlines" and r2.CAmt is None and r2.EID is None and r2.UID == 9007199254740993


def test_landed_file_dedup_counts_copies(spark, sf001):
    got = plans.landed_file_dedup(spark, sf001).collect()
    assert sum(r.n_copies for r in got) == spark.read.parquet(f"{sf001}/landed_files.parquet").count()
