import os
import tempfile

import pytest

from recordflow.sources.files import csv_export, parquet_export
from recordflow.sources.outputs import is_replaceable


def test_an_earlier_export_is_replaced(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="outputs-"), "export")
    df = spark.range(5)
    parquet_export(df, out)
    parquet_export(spark.range(3), out)
    assert spark.read.parquet(out).count() == 3
    csv_export(df, out + ".csv")
    csv_export(df, out + ".csv")
    parquet_export(df.withColumn("p", df.id % 2), out + ".parts", partition_by=["p"])
    assert is_replaceable(spark, out + ".parts")


def test_other_data_is_never_replaced(spark):
    base = tempfile.mkdtemp(prefix="outputs-")
    keep = os.path.join(base, "notes.txt")
    with open(keep, "w") as f:
        f.write("not a job output")  # made up for the test
    with pytest.raises(FileExistsError):
        parquet_export(spark.range(1), base)
    with pytest.raises(FileExistsError):
        csv_export(spark.range(1), keep)
    assert open(keep).read() == "not a job output"


def test_csv_scan_infers_types_and_skips_the_blank_last_line(spark):
    import datetime as dt

    from recordflow.sources.files import csv_scan

    # A claims export as the weekly job wrote it: CRLF line ends and a blank last line (values made up).
    body = (
        "CID,Status,CAmt,created_on\r\n"
        "1234567890123456,Approved,10.5,2024-02-26 10:00:00.123456\r\n"
        '7,"Under Review, late",-1.0,2024-02-27 00:00:00.000000\r\n'
        "\r\n"
    )
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "claims.csv")
    with open(path, "w", newline="") as f:
        f.write(body)
    df = csv_scan(spark, path)
    types = dict(df.dtypes)
    assert types["CID"] == "bigint" and types["CAmt"] == "double" and types["created_on"] == "timestamp_ntz"
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [
        (7, "Under Review, late", -1.0, dt.datetime(2024, 2, 27)),
        (1234567890123456, "Approved", 10.5, dt.datetime(2024, 2, 26, 10, 0, 0, 123456)),
    ]
