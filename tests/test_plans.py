"""Physical plans: no pairwise joins, no single-task windows, filters and projections in the scans."""

import re

import pytest

from recordflow.plans import claims, constraints, fleet, payloads, quality, text, web, weekly

BATCH_JOBS = [
    claims.claim_status_counts, claims.changed_rows, claims.policy_claims_join, claims.current_claim_status_counts,
    claims.late_claim_changes, claims.claim_decision_times, claims.hospital_claim_totals, claims.admin_workload,
    claims.weekly_claim_activity, claims.distinct_claimants_per_policy, claims.claim_amount_quantiles,
    claims.claims_policy_key_check, claims.claim_customer_key_check, claims.claims_quarantine_reasons,
    claims.policy_plan_premiums, claims.hospital_weekly_approvals, claims.admin_decision_latency, claims.plan_loss_ratio, quality.dq_violations, quality.customer_policy_links,
    fleet.mounted_filesystems, fleet.filesystem_usage, fleet.zombie_processes, fleet.top_processes,
    fleet.recent_host_events, fleet.fleet_health_report, fleet.host_kernel_changes, fleet.disk_usage_trend,
    fleet.disk_full_forecast, fleet.filesystem_growth_outliers, fleet.process_ancestry, fleet.host_error_bursts, web.html_table_rows,
    payloads.landed_file_dedup, payloads.json_validate, constraints.primary_key_check,
    constraints.comment_key_check, constraints.varchar_length_check, constraints.user_activity_summary,
    text.numbered_lines, text.matching_line_fields, text.substituted_lines, text.log_filter_format,
]


def _plan(df) -> str:
    """The formatted physical plan, with every scan's pushed filters and read schema in full."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_pairwise_join_and_no_single_task_stage(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "SinglePartition" not in plan
    # every window is partitioned: its spec opens with a key, not with an ordering or a frame
    for first in re.findall(r"windowspecdefinition\(([^,\n]*)", plan):
        assert not re.search(r" (ASC|DESC) NULLS|^(specified|unspecified)", first), first


def test_global_counts_gather_one_row_per_task(spark, sf001):
    # Single-partition exchanges carry one partial aggregate per task, not rows.
    assert "partial_count" in _plan(quality.dq_verdict(spark, sf001))
    plan = _plan(fleet.stale_hosts(spark, sf001))
    assert "partial_max" in plan and "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_log_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(text.log_filter_format(spark, sf001))
    assert re.search(r"PushedFilters: \[.*EqualTo\(kind,syslog\), EqualTo\(level,ERROR\)\]", plan), plan
    schema = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)[0]
    assert "meminfo" not in schema and schema.count(":") == 7, schema


def test_activity_summary_reads_only_key_columns(spark, sf001):
    plan = _plan(constraints.user_activity_summary(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert schemas and all("contents" not in s and "url" not in s for s in schemas), schemas
    assert "Python" not in plan


def test_weekly_extract_reads_each_table_with_the_window_pushed(spark, sf001):
    plan = _plan(claims.changed_rows(spark, sf001))
    assert "LessThanOrEqual(updated_on" in plan
    assert weekly.DEFAULT_AS_OF.isoformat() == "2024-03-02"


def test_window_check_catches_an_unpartitioned_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    firsts = re.findall(r"windowspecdefinition\(([^,\n]*)", _plan(df))
    assert firsts and all(re.search(r" (ASC|DESC) NULLS", f) for f in firsts)


@pytest.mark.parametrize("job", [fleet.top_processes, fleet.recent_host_events])
def test_top_k_limits_each_task_before_the_shuffle(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"WindowGroupLimit .*Partial", plan), plan
