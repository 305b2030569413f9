"""The weekly jobs: the incremental extract and the chain built on it.

The chain runs extract, customer quality, claims load and claim counts for
one ``as_of`` date.  Each step leaves a marker file under the run's folder
once its outputs are complete; a rerun for the same date and the same input
files skips finished steps, so a chain stopped midway resumes without repeating a side effect
(in particular without loading the week's claims into a second snapshot
version).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from recordflow.operators.claims import current_claim_status_counts
from recordflow.operators.incremental import EXTRACT_TABLES, extract_name, incremental_extract as extract_tables, missed_changes
from recordflow.operators.warehouse import merge_claims
from recordflow.plans.quality import customer_quality_report
from recordflow.session import job_dir
from recordflow.sources.files import csv_export, csv_scan, parquet_export
from recordflow.sources.outputs import replace_output
from recordflow.sources.tables import input_state, read_table
from recordflow.sources.versioned import is_complete, read_before, version_path, versions, write_version_at

DEFAULT_AS_OF = dt.date(2024, 3, 2)


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name.lower()) for name in EXTRACT_TABLES}


def incremental_extract(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF, days: int = 7,
                        out_dir: str | None = None) -> DataFrame:
    """Export the week's changed rows of the four insurance tables to CSV and Parquet; return counts."""
    out = out_dir or job_dir(spark, "incremental_extract", data_dir)
    return extract_tables(spark, _tables(spark, data_dir), out, as_of, days)


def claims_extract_csv_scan(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                            days: int = 7) -> DataFrame:
    """The week's claims extract, exported and read back from its CSV copy with the table's types.

    Shows that the CSV export keeps every value (microseconds, quotes, blanks)
    through a round trip.
    """
    out = job_dir(spark, "claims_extract_csv", data_dir)
    claims = read_table(spark, data_dir, "claims")
    extract_tables(spark, {"Claims": claims}, out, as_of, days).collect()
    return csv_scan(spark, f"{out}/{extract_name('Claims', as_of, days)}.csv", claims.schema)


def catch_up_extract(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Export the claim changes that no weekly extract delivered, as Parquet and CSV, replacing the last such export."""
    out = job_dir(spark, "catch_up_extract", data_dir)
    parquet_export(missed_changes(read_table(spark, data_dir, "claims"), as_of), f"{out}/missed_claims.parquet")
    written = spark.read.parquet(f"{out}/missed_claims.parquet")
    csv_export(written, f"{out}/missed_claims.csv")
    return written


def _fs(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def _read_marker(spark: SparkSession, path: str) -> str | None:
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _write_marker(spark: SparkSession, path: str, text: str) -> None:
    p, fs = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def weekly_claims_run(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Run the weekly chain for ``as_of`` and return the claim status counts it wrote.

    A failed quality verdict is recorded in the run's folder but does not
    stop the chain.  Changed input tables start a run of their own.
    """
    state = input_state(spark, data_dir, [name.lower() for name in EXTRACT_TABLES])
    run = f"{job_dir(spark, 'weekly_claims_run', data_dir)}/as_of={as_of.isoformat()}/input={state}"
    marks = f"{run}/_steps"

    if _read_marker(spark, f"{marks}/extract") is None:
        counts = incremental_extract(spark, data_dir, as_of, out_dir=f"{run}/extracts")
        replace_output(counts, f"{run}/extract_counts.parquet")
        _write_marker(spark, f"{marks}/extract", "done")

    if _read_marker(spark, f"{marks}/quality") is None:
        customer_quality_report(spark, data_dir, as_of, out_dir=f"{run}/quality")
        _write_marker(spark, f"{marks}/quality", "done")

    snapshot_path = _read_marker(spark, f"{marks}/load")
    if snapshot_path is None:
        # The target version is recorded before it is written, so a run stopped
        # mid-load finishes that same version instead of adding another one.
        base = job_dir(spark, "claims_snapshot", data_dir)
        target = _read_marker(spark, f"{marks}/load.pending")
        if target is None:
            done = versions(spark, base)
            target = version_path(base, done[-1] + 1 if done else 1)
            _write_marker(spark, f"{marks}/load.pending", target)
        if not is_complete(spark, target):
            version = int(target.rsplit("v=", 1)[1])
            snapshot = merge_claims(read_before(spark, base, version), read_table(spark, data_dir, "claims"))
            write_version_at(spark, snapshot, base, version)
        snapshot_path = target
        _write_marker(spark, f"{marks}/load", snapshot_path)

    counts_path = f"{run}/claim_status_counts.parquet"
    if _read_marker(spark, f"{marks}/counts") is None:
        current = spark.read.parquet(snapshot_path)
        counts = current_claim_status_counts(read_table(spark, data_dir, "policies"), current, current=current)
        replace_output(counts, counts_path)
        _write_marker(spark, f"{marks}/counts", "done")
    return spark.read.parquet(counts_path)
