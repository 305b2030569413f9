"""Jobs that keep results between runs notice when their input or their checkpoint is replaced."""

import os
import shutil
import tempfile

import duckdb
import pytest

from recordflow.operators import claims_sql
from recordflow.plans import claims, weekly
from tests.oracle import assert_matches_sql, duck, rows_of_spark

TABLES = ("customers", "admins", "policies", "claims")


def copy_tables(src, data, tables=TABLES):
    for t in tables:
        shutil.copyfile(os.path.join(src, f"{t}.parquet"), os.path.join(data, f"{t}.parquet"))


@pytest.mark.parametrize("job", [weekly.weekly_claims_run])
def test_replaced_tables_give_new_results(spark, data_root, job):
    data = tempfile.mkdtemp(prefix="changed-")
    whole = os.path.join(data_root, "sf0.01")
    copy_tables(whole, data)
    duckdb.sql(f"COPY (SELECT * FROM read_parquet('{whole}/claims.parquet') LIMIT 500) TO '{data}/claims.parquet'")
    job(spark, data).collect()
    copy_tables(whole, data)
    larger = job(spark, data)
    assert_matches_sql(larger, duck(data), claims_sql.CURRENT_CLAIM_STATUS_COUNTS_SQL)
    assert rows_of_spark(job(spark, data)) == rows_of_spark(larger)


@pytest.mark.parametrize("job", [
    claims.claims_feed_quarantine, weekly.weekly_claims_run, weekly.incremental_extract, weekly.claims_extract_csv_scan,
    claims.warehouse_load, claims.claim_status_history
    ])
def test_empty_tables_give_empty_results(spark, data_root, job):
    data = tempfile.mkdtemp(prefix="empty-")
    for t in TABLES:
        src = os.path.join(data_root, "sf0.001", f"{t}.parquet")
        duckdb.sql(f"COPY (SELECT * FROM read_parquet('{src}') LIMIT 0) TO '{data}/{t}.parquet'")
    rows = job(spark, data).collect()
    assert not rows or job is weekly.incremental_extract


def test_quarantine_counts_are_written(spark, data_root):
    data = os.path.join(data_root, "odd")
    rows = claims.claims_feed_quarantine(spark, data).collect()
    counts = claims.quarantine_counts(spark, data).collect()
    assert [tuple(c) for c in counts] == [(sum(r.is_valid for r in rows), sum(not r.is_valid for r in rows))]
