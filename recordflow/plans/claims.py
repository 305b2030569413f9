"""Claims jobs over a data folder holding ``claims``, ``policies``, ``admins`` and ``customers``.

Each function takes ``(spark, data_dir)``, reads the tables it needs whole
and returns the job's result as a DataFrame.  Jobs that keep tables write
them under the session's shared folder (see ``recordflow.session``).
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession

from recordflow.operators import claims as ops
from recordflow.operators import claim_audit, customers, handover, pseudonyms, reserves, warehouse
from recordflow.session import job_dir, ship_package
from recordflow.sources.outputs import replace_output
from recordflow.sources.tables import read_table, read_table_stream, stream_source
from recordflow.sources.versioned import write_version
from recordflow.streaming.jobs import stream_claim_history

DEFAULT_AS_OF = dt.date(2024, 3, 2)


def changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims rows updated in the eight-day window ending at midnight after 2024-03-02."""
    return ops.changed_rows(read_table(spark, data_dir, "claims"), DEFAULT_AS_OF)


def policy_claims_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.policy_claims_join(read_table(spark, data_dir, "policies"), read_table(spark, data_dir, "claims"))


def claim_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship analysis: open, approved and declined claim rows per policy."""
    return ops.claim_status_counts(read_table(spark, data_dir, "policies"), read_table(spark, data_dir, "claims"))


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the claims feed into the warehouse snapshot (current version per claim)."""
    target = job_dir(spark, "claims_snapshot", data_dir)
    return warehouse.warehouse_load(spark, read_table(spark, data_dir, "claims"), target)


def current_claim_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.current_claim_status_counts(
        read_table(spark, data_dir, "policies"), read_table(spark, data_dir, "claims")
    )


def claim_status_history(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the history table up to date with the files added to the claims table since the last call."""
    base = job_dir(spark, "claim_status_history", stream_source(spark, data_dir, "claims"))
    changes = read_table_stream(spark, data_dir, "claims", max_files_per_trigger)
    return stream_claim_history(spark, changes, f"{base}/table", f"{base}/checkpoint")


def late_claim_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.late_claim_changes(read_table(spark, data_dir, "claims"))


def claim_decision_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.claim_decision_times(read_table(spark, data_dir, "claims"))


def hospital_claim_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.hospital_claim_totals(read_table(spark, data_dir, "claims"))


def admin_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.admin_workload(read_table(spark, data_dir, "admins"), read_table(spark, data_dir, "claims"))


def weekly_claim_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.weekly_claim_activity(read_table(spark, data_dir, "claims"))


def distinct_claimants_per_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.distinct_claimants_per_policy(read_table(spark, data_dir, "claims"))


def claim_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.claim_amount_quantiles(read_table(spark, data_dir, "claims"))


def claims_feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feed; write clean rows and quarantined rows as two tables.

    One pass writes the annotated feed partitioned by validity:
    ``is_valid=true`` is the clean claims table and ``is_valid=false`` the
    quarantine, each row carrying its reasons.  The number of rows of each
    kind is written beside them (see ``quarantine_counts``).
    """
    base = job_dir(spark, "claims_quarantine", data_dir)
    out = f"{base}/rows"
    annotated = ops.claims_feed_quarantine(read_table(spark, data_dir, "claims"), read_table(spark, data_dir, "policies"))
    replace_output(annotated, out, partition_by=["is_valid"])
    back = spark.read.schema(annotated.schema).parquet(out)
    replace_output(ops.validity_counts(back), f"{base}/counts")
    return back.select(*ops.CLAIM_COLUMNS, "status_clean", "reasons", "is_valid")


def quarantine_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of valid and quarantined rows from the last quarantine run."""
    return spark.read.parquet(f"{job_dir(spark, 'claims_quarantine', data_dir)}/counts")


def claims_policy_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.claims_policy_key_check(read_table(spark, data_dir, "claims"), read_table(spark, data_dir, "policies"))


def claim_customer_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.claim_customer_key_check(read_table(spark, data_dir, "claims"), read_table(spark, data_dir, "customers"))


def claims_quarantine_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many feed rows each quarantine reason catches, and how many pass."""
    annotated = ops.claims_feed_quarantine(read_table(spark, data_dir, "claims"), read_table(spark, data_dir, "policies"))
    return ops.quarantine_reason_counts(annotated)


def policy_plan_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.policy_plan_premiums(read_table(spark, data_dir, "policies"))


def hospital_weekly_approvals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.hospital_weekly_approvals(read_table(spark, data_dir, "claims"))


def admin_decision_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.admin_decision_latency(read_table(spark, data_dir, "claims"))


def plan_loss_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.plan_loss_ratio(read_table(spark, data_dir, "policies"), read_table(spark, data_dir, "claims"))


def reopened_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.reopened_claims(read_table(spark, data_dir, "claims"))


def weekly_claim_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.weekly_claim_backlog(read_table(spark, data_dir, "claims"))


def claims_outside_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.claims_outside_cover(read_table(spark, data_dir, "policies"), read_table(spark, data_dir, "claims"))


def pseudonymous_claims(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """Write a release of the current claims in which only ``secret`` links a person to a customer.

    Without a secret one is drawn at random and forgotten: the release is then
    consistent in itself, but can be linked to nothing else.
    """
    ship_package(spark)
    release = pseudonyms.pseudonymous_claims(
        ops.current_claims(read_table(spark, data_dir, "claims")), read_table(spark, data_dir, "customers"), secret or secrets.token_hex(32))
    return spark.read.parquet(write_version(spark, release, job_dir(spark, "pseudonymous_claims", data_dir)))


def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_overview(*[read_table(spark, data_dir, t) for t in ("customers", "policies", "claims")])


def duplicate_claim_suspects(spark: SparkSession, data_dir: str, days: int = 7, percent: int = 5) -> DataFrame:
    return claim_audit.duplicate_claim_suspects(read_table(spark, data_dir, "claims"), days, percent)


def coverage_exhaustion(spark: SparkSession, data_dir: str) -> DataFrame:
    return claim_audit.coverage_exhaustion(read_table(spark, data_dir, "policies"), read_table(spark, data_dir, "claims"))


def open_claims_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    return handover.open_claims_handover(read_table(spark, data_dir, "admins"), read_table(spark, data_dir, "claims"))


def claims_reserve_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reserves.claims_reserve_estimate(read_table(spark, data_dir, "claims"))
