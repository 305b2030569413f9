"""Customer data-quality jobs over a data folder holding ``customers`` and ``policies``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from recordflow.operators import customers as cust
from recordflow.operators import quality as q
from recordflow.operators.claims import changed_rows
from recordflow.session import job_dir
from recordflow.sources.files import csv_export
from recordflow.sources.outputs import replace_output
from recordflow.sources.tables import read_table
from recordflow.sources.versioned import read_latest, write_version

DEFAULT_AS_OF = dt.date(2024, 3, 2)


def _single(spark: SparkSession, data_dir: str, rules: list[q.Rule]) -> DataFrame:
    return q.dq_violations(read_table(spark, data_dir, "customers"), rules)


def dq_uid(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(spark, data_dir, q.dq_uid())


def dq_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(spark, data_dir, q.dq_name())


def dq_email(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(spark, data_dir, q.dq_email())


def dq_password(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(spark, data_dir, q.dq_password())


def dq_health_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(spark, data_dir, q.dq_health_condition())


def dq_dob(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(spark, data_dir, q.dq_dob())


def dq_pids(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(spark, data_dir, q.dq_pids())


def dq_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """All thirteen checks over every customer row, in one scan."""
    return _single(spark, data_dir, q.customer_rules())


def dq_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.dq_verdict(dq_violations(spark, data_dir))


def customer_quality_report(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF, days: int = 7, out_dir: str | None = None
) -> DataFrame:
    """Validate the week's customer extract; write the issue log; return the verdict.

    The log (``issues.csv``) has one line per failed check with rec_id, UID,
    column and rule.  The verdict row counts the window rows and the failed
    checks in one aggregation over the same window.
    """
    out = out_dir or job_dir(spark, "customer_quality", data_dir)
    window = changed_rows(read_table(spark, data_dir, "customers"), as_of, days)
    csv_export(q.dq_violations(window), f"{out}/issues.csv")
    verdict = q.quality_summary(window)
    replace_output(verdict, f"{out}/verdict.parquet")
    return spark.read.parquet(f"{out}/verdict.parquet")


def customer_latest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the customer extract into the customer table (latest record per UID text)."""
    target = job_dir(spark, "customer_table", data_dir)
    merged = cust.customer_latest_records(read_table(spark, data_dir, "customers"), read_latest(spark, target))
    return spark.read.parquet(write_version(spark, merged, target))


def customer_policy_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.customer_policy_links(read_table(spark, data_dir, "customers"), read_table(spark, data_dir, "policies"))
