"""Jobs over current claims, customers and host logs, against reference SQL and on made-up rows."""

import datetime as dt
import itertools
import os
import random
from collections import Counter

import pytest
from tests.oracle import assert_matches_sql, duck

from recordflow.operators import claim_audit, claims_sql, fleet_sql, incremental, weekly_sql
from recordflow.operators.handover import open_claims_handover
from recordflow.operators.outages import fleet_availability
from recordflow.plans import claims, fleet, weekly
from recordflow.session import job_dir
from recordflow.sources.files import csv_scan

T0 = dt.datetime(2024, 1, 1)
CLAIMS = ("CID bigint, Status string, CAmt double, EID bigint, HEID bigint, UID bigint, PID bigint, "
          "created_on timestamp_ntz, updated_on timestamp_ntz, ingested_at timestamp_ntz")
POLICIES = "PID bigint, UID bigint, plan string, premium double, coverage double, start_date date, end_date date, updated_on timestamp_ntz"


def claim(cid, amount=1.0, status="Approved", eid=1, heid=1, uid=1, pid=1, created=T0):
    return (cid, status, amount, eid, heid, uid, pid, created, T0, T0)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (claims.duplicate_claim_suspects, claims_sql.DUPLICATE_CLAIM_SUSPECTS_SQL),
    (claims.coverage_exhaustion, claims_sql.COVERAGE_EXHAUSTION_SQL),
    (claims.customer_overview, claims_sql.CUSTOMER_OVERVIEW_SQL),
    (claims.claims_reserve_estimate, claims_sql.CLAIMS_RESERVE_ESTIMATE_SQL),
    (fleet.fleet_availability, fleet_sql.FLEET_AVAILABILITY_SQL),
    (weekly.catch_up_extract, weekly_sql.MISSED_CLAIM_CHANGES_SQL),
], ids=lambda v: getattr(v, "__name__", ""))
def test_jobs_match_reference_sql(spark, data_root, tables, job, sql):
    data = os.path.join(data_root, tables)
    if not os.path.exists(data):
        pytest.skip("no such tables")
    assert_matches_sql(job(spark, data), duck(data), sql)


def test_catch_up_csv_keeps_every_value(spark, sf001):
    missed = weekly.catch_up_extract(spark, sf001)
    back = csv_scan(spark, f"{job_dir(spark, 'catch_up_extract', sf001)}/missed_claims.csv", missed.schema)
    assert Counter(missed.collect()) == Counter(back.collect())


def test_missed_changes_spread_over_more_tasks_with_more_rows(spark, monkeypatch):
    monkeypatch.setattr(incremental, "TASK_ROWS", 20)
    rows = spark.createDataFrame([claim(i) for i in range(600)], CLAIMS)
    missed = incremental.missed_changes(rows, dt.date(2024, 3, 2))
    assert missed.rdd.getNumPartitions() == 30
    assert incremental.missed_changes(rows.limit(0), dt.date(2024, 3, 2)).collect() == []


def test_suspects_at_the_limits(spark):
    week = dt.timedelta(days=7)
    rows = [claim(1, 100.0), claim(2, 105.0, created=T0 + week), claim(3, 105.01), claim(4, 100.0, created=T0 + week + dt.timedelta(microseconds=1)),
            claim(5, None), claim(6, 0.0), claim(7, -100.0), claim(8, 100.0, uid=2), claim(9, 100.0, heid=2), claim(10, float("nan"))]
    got = {(r.first_CID, r.second_CID) for r in claim_audit.duplicate_claim_suspects(spark.createDataFrame(rows, CLAIMS)).collect()}
    assert got == {(1, 2), (3, 2), (2, 4)}


def test_suspects_match_comparing_all_pairs(spark):
    rng = random.Random(5)
    rows = [claim(i, round(rng.choice([0.01, 0.2, 1, 20, 1000]) * rng.uniform(1, 1.3), 2), uid=rng.randrange(2), pid=rng.choice([1, 2, None]),
                  created=T0 + dt.timedelta(hours=rng.randrange(900))) for i in range(300)]
    expected = set()
    for a, b in itertools.combinations(sorted(rows, key=lambda r: (r[7], r[0])), 2):
        low, high = sorted([round(a[2] * 100), round(b[2] * 100)])
        if a[5] == b[5] and b[7] - a[7] <= dt.timedelta(days=7) and high * 100 <= low * 105:
            expected.add((a[0], b[0], None if None in (a[6], b[6]) else a[6] == b[6]))
    got = claim_audit.duplicate_claim_suspects(spark.createDataFrame(rows, CLAIMS)).collect()
    assert len(got) == len(expected) and {(r.first_CID, r.second_CID, r.same_policy) for r in got} == expected


def test_coverage_with_refunds_matches_a_running_sum(spark):
    rng = random.Random(9)
    rows = [claim(i, rng.choice([None, round(rng.uniform(-60, 90), 2)]), pid=rng.randrange(40), created=T0 + dt.timedelta(hours=rng.randrange(100)))
            for i in range(600)]
    covers = {pid: rng.choice([None, 0.0, 50.0, 150.0, 300.0]) for pid in range(40)}
    policies = [(pid, 1, "a", 1.0, cover, T0.date(), None, T0) for pid, cover in covers.items()]
    expected = {}
    for pid, cover in covers.items():
        mine = sorted((r for r in rows if r[6] == pid and r[2] is not None), key=lambda r: (r[7], r[0]))
        so_far = 0
        for i, r in enumerate(mine):
            so_far += round(r[2] * 100)
            if cover is not None and so_far > cover * 100:
                expected[pid] = (cover, r[0], r[7], len(mine) - i - 1, sum(round(x[2] * 100) for x in mine) / 100)
                break
    got = claim_audit.coverage_exhaustion(spark.createDataFrame(policies, POLICIES), spark.createDataFrame(rows, CLAIMS)).collect()
    assert expected and {r.PID: tuple(r)[1:] for r in got} == expected


@pytest.mark.parametrize("officers, kept, moved", [(4, [0, 3, 3, 9], 0), (4, [0, 3, 3, 9], 2), (4, [0, 3, 3, 9], 8), (3, [5, 0, 1], 100), (7, [], 3), (0, [], 5)])
def test_handover_evens_workloads(spark, officers, kept, moved):
    admins = [(e, "claims_officer", True) for e in range(officers)] + [(90, "claims_officer", False), (91, "auditor", True)]
    holders = [e for e, n in enumerate(kept) for _ in range(n)] + [91] * 4
    left = [[None, 90, 77][i % 3] for i in range(moved)]
    rows = [claim(i, status="Under Review", eid=e) for i, e in enumerate(holders + left)] + [claim(999, eid=90)]
    random.Random(1).shuffle(rows)
    a, c = spark.createDataFrame(admins, "EID bigint, role string, active boolean"), spark.createDataFrame(rows, CLAIMS)
    got = {r.CID: (r.old_EID, r.new_EID) for r in open_claims_handover(a, c).collect()}
    assert {cid: old for cid, (old, _) in got.items()} == {len(holders) + i: e for i, e in enumerate(left)}
    took = Counter(new for _, new in got.values())
    if not officers:
        assert set(took) == {None}
        return
    loads = {e: took[e] + (kept[e] if e < len(kept) else 0) for e in range(officers)}
    assert sum(took.values()) == moved and set(took) <= set(loads)
    assert all(loads[e] <= min(loads.values()) + 1 for e in took)
    assert got == {r.CID: (r.old_EID, r.new_EID) for r in open_claims_handover(a, c.repartition(5)).collect()}


def test_outages_are_split_by_month(spark):
    def at(month, day):
        return dt.datetime(2024, month, day)

    logs = spark.createDataFrame([
        ("a", at(1, 1), "syslog"), ("a", at(1, 31), "shutdown"), ("a", at(2, 2), "reboot"), ("b", at(2, 28), "shutdown"),
        ("c", at(2, 10), "reboot"), ("c", at(3, 1), "syslog"),
    ], "host string, ts timestamp_ntz, kind string")
    got = {(r.host, r.month.month): (r.n_reboots, r.down_minutes, r.availability_pct) for r in fleet_availability(logs).collect()}
    day = 1440.0
    assert got == {
        ("a", 1): (0, day, pytest.approx(100 - 100 / 31)), ("a", 2): (1, day, pytest.approx(100 - 100 / 29)), ("a", 3): (0, 0.0, None),
        ("b", 1): (0, 0.0, 100.0), ("b", 2): (0, 2 * day, pytest.approx(100 - 200 / 29)), ("b", 3): (0, 0.0, None),
        ("c", 1): (0, 0.0, 100.0), ("c", 2): (1, 0.0, 100.0), ("c", 3): (0, 0.0, None),
    }
    assert fleet_availability(logs.limit(0)).collect() == []
