import datetime as dt
import glob
import os
import tempfile

from pyspark.sql import functions as F
from recordflow.operators import weekly_sql as sql
from recordflow.operators.incremental import extract_name
from recordflow.plans import weekly as plans
from recordflow.sources.files import csv_scan
from recordflow.sources.tables import read_table
from tests.oracle import assert_matches_sql, duck, rows_of_spark


def test_incremental_extract_counts(spark, sf001):
    assert_matches_sql(plans.incremental_extract(spark, sf001), duck(sf001), sql.INCREMENTAL_EXTRACT_SQL)


def test_incremental_extract_files_round_trip(spark, data_root):
    odd = f"{data_root}/odd"
    out = tempfile.mkdtemp(prefix="extract-")
    plans.incremental_extract(spark, odd, out_dir=out).collect()
    plans.incremental_extract(spark, odd, out_dir=out).collect()  # a rerun replaces the same outputs
    claims = read_table(spark, odd, "claims")
    lo, hi = dt.datetime(2024, 2, 24), dt.datetime(2024, 3, 3)
    expected = rows_of_spark(claims.where(F.col("updated_on").between(lo, hi)))
    name = extract_name("Claims", dt.date(2024, 3, 2))
    assert sorted(os.listdir(out)) == sorted(
        f"{extract_name(t, dt.date(2024, 3, 2))}.{ext}" for t in ("Customers", "Admins", "Policies", "Claims")
        for ext in ("csv", "parquet")
    )
    assert rows_of_spark(spark.read.parquet(f"{out}/{name}.parquet")) == expected
    assert rows_of_spark(csv_scan(spark, f"{out}/{name}.csv", claims.schema)) == expected


def test_claims_extract_csv_read_back(spark, data_root):
    for folder in ("sf0.01", "odd"):
        d = f"{data_root}/{folder}"
        assert_matches_sql(plans.claims_extract_csv_scan(spark, d), duck(d), sql.CLAIMS_EXTRACT_CSV_SCAN_SQL)
