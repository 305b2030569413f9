import datetime as dt

import pytest
from pyspark.sql import Row

from recordflow.operators import claims as ops
from recordflow.operators import claims_sql as sql
from recordflow.plans import claims as plans
from tests.oracle import assert_matches_sql, duck

CASES = [
    (plans.claim_status_counts, sql.CLAIM_STATUS_COUNTS_SQL),
    (plans.changed_rows, sql.CHANGED_ROWS_SQL),
    (plans.policy_claims_join, sql.POLICY_CLAIMS_JOIN_SQL),
    (plans.warehouse_load, sql.WAREHOUSE_SNAPSHOT_SQL),
    (plans.current_claim_status_counts, sql.CURRENT_CLAIM_STATUS_COUNTS_SQL),
    (plans.hospital_claim_totals, sql.HOSPITAL_CLAIM_TOTALS_SQL),
    (plans.admin_workload, sql.ADMIN_WORKLOAD_SQL),
    (plans.weekly_claim_activity, sql.WEEKLY_CLAIM_ACTIVITY_SQL),
    (plans.claim_decision_times, sql.CLAIM_DECISION_TIMES_SQL),
    (plans.late_claim_changes, sql.LATE_CLAIM_CHANGES_SQL),
    (plans.claim_status_history, sql.CLAIM_STATUS_HISTORY_SQL),
    (plans.claims_feed_quarantine, sql.CLAIMS_FEED_QUARANTINE_SQL),
    (plans.claims_policy_key_check, sql.CLAIMS_POLICY_KEY_CHECK_SQL),
    (plans.claim_customer_key_check, sql.CLAIM_CUSTOMER_KEY_CHECK_SQL),
    (plans.distinct_claimants_per_policy, sql.DISTINCT_CLAIMANTS_PER_POLICY_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, query):
    assert_matches_sql(job(spark, sf001), duck(sf001), query)


@pytest.mark.parametrize("job,query", CASES[:6], ids=[c[0].__name__ for c in CASES[:6]])
def test_matches_reference_sql_on_odd_rows(spark, data_root, job, query):
    odd = f"{data_root}/odd"
    assert_matches_sql(job(spark, odd), duck(odd), query)


def _claim(cid, status, amt, pid, upd, ing, uid=2000000000000001):
    base = dt.datetime(2024, 2, 1)
    return Row(
        CID=cid, Status=status, CAmt=amt, EID=1000000000000001, HEID=3000000000000001, UID=uid, PID=pid,
        created_on=base, updated_on=upd, ingested_at=ing,
    )


def test_status_counts_multiply_by_policy_repeats_and_keep_odd_statuses(spark):
    t = dt.datetime(2024, 2, 2)
    claims = spark.createDataFrame([
        _claim(1, "Under Review", 1.0, 7, t, t),
        _claim(2, "approved", 1.0, 7, t, t),
        _claim(3, "Approved ", 1.0, 8, t, t),
        _claim(4, None, 1.0, 8, t, t),
        _claim(5, "Declined", 1.0, None, t, t),
        _claim(6, "Declined", 1.0, 9, t, t),
    ])
    policies = spark.createDataFrame([Row(PID=7, plan="a"), Row(PID=7, plan="a"), Row(PID=8, plan="b"), Row(PID=None, plan="c")])
    got = {r.PID: (r.OpenClaims, r.ApprovedClaims, r.DeclinedClaims) for r in ops.claim_status_counts(policies, claims).collect()}
    assert got == {7: (2, 0, 0), 8: (0, 0, 0)}


def test_current_claim_ignores_late_older_version_and_replays(spark):
    t1, t2 = dt.datetime(2024, 2, 1), dt.datetime(2024, 2, 5)
    rows = [
        _claim(1, "Approved", 5.0, 7, t2, t1),
        _claim(1, "Under Review", 5.0, 7, t1, t2),  # older version landing late
        _claim(1, "Approved", 5.0, 7, t2, t1),  # exact replay
        _claim(2, "Declined", 1.0, 7, None, t1),
        _claim(2, "Approved", 1.0, 7, None, t2),  # NULL updated_on: arrival decides
    ]
    cur = {r.CID: r.Status for r in ops.current_claims(spark.createDataFrame(rows)).collect()}
    assert cur == {1: "Approved", 2: "Approved"}


def test_changed_rows_keeps_both_window_edges(spark):
    lo, hi = dt.datetime(2024, 2, 24), dt.datetime(2024, 3, 3)
    rows = [
        _claim(1, "Approved", 1.0, 1, lo, lo),
        _claim(2, "Approved", 1.0, 1, hi, hi),
        _claim(3, "Approved", 1.0, 1, hi + dt.timedelta(microseconds=1), hi),
        _claim(4, "Approved", 1.0, 1, lo - dt.timedelta(microseconds=1), hi),
        _claim(5, "Approved", 1.0, 1, None, hi),
    ]
    df = spark.createDataFrame(rows)
    df = df.withColumn("updated_on", df["updated_on"].cast("timestamp_ntz"))
    got = sorted(r.CID for r in ops.changed_rows(df, dt.date(2024, 3, 2)).collect())
    assert got == [1, 2]


def test_changed_rows_filter_reaches_parquet_scan(spark, sf001):
    df = ops.changed_rows(spark.read.parquet(f"{sf001}/claims.parquet"), dt.date(2024, 3, 2))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(updated_on), GreaterThanOrEqual(updated_on" in plan


def test_quarantine_reasons_in_order(spark):
    t = dt.datetime(2024, 2, 2)
    claims = spark.createDataFrame([
        _claim(1, " approved\t", 1.0, 7, t, t),
        _claim(2, "Pending Docs", -1.0, 99, None, t),
        _claim(3, "Under  Review", None, None, t, t),
    ])
    policies = spark.createDataFrame([Row(PID=7)])
    got = {r.CID: (r.status_clean, list(r.reasons), r.is_valid) for r in ops.claims_feed_quarantine(claims, policies).collect()}
    assert got[1] == ("Approved", [], True)
    assert got[2] == (None, ["bad_status", "bad_amount", "no_policy", "no_update_time"], False)
    assert got[3] == (None, ["bad_status", "bad_amount", "no_policy"], False)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query", [
    (plans.claims_quarantine_reasons, sql.QUARANTINE_REASON_COUNTS_SQL),
    (plans.policy_plan_premiums, sql.POLICY_PLAN_PREMIUMS_SQL),
    (plans.plan_loss_ratio, sql.PLAN_LOSS_RATIO_SQL),
], ids=["claims_quarantine_reasons", "policy_plan_premiums", "plan_loss_ratio"])
def test_added_claims_queries(spark, data_root, folder, job, query):
    d = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, d), duck(d), query)


def test_approx_quantiles_within_the_rank_bound(spark, data_root):
    import math

    for folder in ("sf0.01", "odd"):
        d = f"{data_root}/{folder}"
        amounts = {}
        for r in duck(d).sql(
            "SELECT Status, CAmt FROM claims WHERE CAmt IS NOT NULL AND Status IN ('Under Review', 'Approved', 'Declined')"
        ).fetchall():
            amounts.setdefault(r[0], []).append(r[1])
        got = {r.Status: r for r in plans.claim_amount_quantiles(spark, d).collect()}
        assert set(got) == set(amounts)
        for status, values in amounts.items():
            values.sort()
            n = len(values)
            assert got[status].n_rows == n
            for q, v in ((0.5, got[status].p50), (0.9, got[status].p90), (0.99, got[status].p99)):
                lo, hi = q * n - 0.01 * n, q * n + 0.01 * n
                ranks = [i + 1 for i, x in enumerate(values) if x == v]
                assert ranks and any(math.floor(lo) <= k <= math.ceil(hi) for k in ranks), (status, q, v)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hospital_weekly_approvals(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_matches_sql(plans.hospital_weekly_approvals(spark, d), duck(d), sql.HOSPITAL_WEEKLY_APPROVALS_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_admin_decision_latency_against_a_sorted_walk(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    rows = duck(d).sql(
        "SELECT CID, Status, updated_on, created_on, CAmt, EID, HEID, UID, PID, ingested_at FROM claims "
        "WHERE updated_on IS NOT NULL AND Status IN ('Approved', 'Declined')"
    ).fetchall()

    def order(r):
        return tuple((0,) if v is None else (1, v) for v in (r[2], r[1], r[3], r[4], r[5], r[6], r[7], r[8], r[9]))

    first = {}
    for r in rows:
        if r[0] not in first or order(r) < order(first[r[0]]):
            first[r[0]] = r
    per_admin = {}
    for r in first.values():
        per_admin.setdefault(r[5], []).append((r[2] - r[3]).total_seconds() / 3600)
    got = {r.EID: r for r in plans.admin_decision_latency(spark, d).collect()}
    assert set(got) == set(per_admin)
    for eid, hours in per_admin.items():
        hours.sort()
        n = len(hours)
        assert got[eid].n_decided == n
        assert abs(got[eid].mean_hours - sum(hours) / n) < 1e-6 * max(1.0, abs(sum(hours) / n))
        ranks = [i + 1 for i, h in enumerate(hours) if abs(h - got[eid].median_hours) < 1e-9]
        assert ranks and any(abs(k - 0.5 * n) <= max(1, n / 10_000) + 1 for k in ranks), (eid, n, ranks)
