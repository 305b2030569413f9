"""Claims over time and hosts over their reboots: against SQL on the stored tables, and on rows that hit each rule."""

import datetime as dt

import pytest

from recordflow.operators import claims as ops
from recordflow.operators import claims_sql, fleet_sql, outages
from recordflow.plans import claims, fleet
from tests.oracle import assert_matches_sql, duck

CASES = [
    (claims.reopened_claims, claims_sql.REOPENED_CLAIMS_SQL),
    (claims.weekly_claim_backlog, claims_sql.WEEKLY_CLAIM_BACKLOG_SQL),
    (claims.claims_outside_cover, claims_sql.CLAIMS_OUTSIDE_COVER_SQL),
    (fleet.host_outage_report, fleet_sql.HOST_OUTAGE_REPORT_SQL),
    (fleet.uptime_reboot_mismatch, fleet_sql.UPTIME_REBOOT_MISMATCH_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, query):
    d = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, d), duck(d), query)


def at(day, hour=0, minute=0, micro=0):
    return dt.datetime(2024, 1, day, hour, minute, 0, micro)


CLAIMS = ("CID long, Status string, CAmt double, EID long, HEID long, UID long, PID long, created_on timestamp_ntz, "
          "updated_on timestamp_ntz, ingested_at timestamp_ntz")


def feed(spark, rows):
    return spark.createDataFrame([(c, s, a, 1, 1, 1, 7, at(1), t, t or at(1)) for c, s, a, t in rows], CLAIMS)


def test_a_claim_is_reopened_by_the_first_review_after_its_last_decision(spark):
    rows = feed(spark, [
        (1, "Approved", 1.0, at(2)), (1, "Under Review", 1.0, at(3)), (1, "Declined", 1.0, at(4)), (1, None, 1.0, at(5)),
        (1, "Under Review", 1.0, at(6)), (1, "approved", 1.0, at(7)), (1, "Under Review", 1.0, at(8)),
        (2, "Approved", 1.0, None), (2, "Under Review", 1.0, at(3)),  # never decided at a known time
        (3, "Approved", 1.0, at(2)), (3, "under review", 1.0, at(3)),  # another status than under review
    ])
    assert list(map(tuple, ops.reopened_claims(rows).collect())) == [(1, 7, "Declined", at(4), at(6))]


def test_backlog_leaves_no_amount_behind(spark):
    # 2024-01-01 is a Monday. A version replaced within its week never shows.
    rows = feed(spark, [
        (1, "Under Review", 0.1, at(1)), (2, "Under Review", 0.2, at(7, 23, 59)), (3, "Under Review", None, at(2)), (4, "Declined", 5.0, at(3)),
        (4, "Approved", 5.0, at(4)), (1, "Approved", 0.1, at(8)), (2, "Declined", 0.2, at(9)), (3, "Approved", 0.0, at(30)),
    ])
    got = sorted(map(tuple, ops.weekly_claim_backlog(rows).collect()))
    assert got == [(dt.date(2024, 1, 1), 3, 1, 0, 0.1 + 0.2 - 4e-17), (dt.date(2024, 1, 8), 1, 2, 1, 0.0), (dt.date(2024, 1, 29), 0, 3, 1, 0.0)]


LOGS = "host string, ts timestamp_ntz, kind string, program string, pid long, level string, message string"
SNAPS = "host string, collected_at timestamp_ntz, uptime string"


def line(minutes, load):
    return f" 10:00:00 up {minutes} min,  1 user,  load average: {load}, 0.1, 0.1"


def test_outage_of_each_reboot(spark):
    def error(ts, message="x", level="error"):
        return ("a", ts, "syslog", "p", 1, level, message)

    def event(kind, ts, message=""):
        return ("a", ts, kind, "p", None, None, message)

    logs = spark.createDataFrame([
        event("shutdown", at(1, 10)), event("reboot", at(1, 10)), event("reboot", at(1, 10), "again"),  # down and up at once, one row
        event("reboot", at(1, 12)),  # no shutdown since
        event("shutdown", at(2, 1)), event("shutdown", at(2, 2)), event("reboot", at(2, 3)),
        error(at(1, 9)), error(at(1, 9), "y", "ERROR"), error(at(1, 9)), error(at(1, 8, 59, 999999)), error(at(1, 10)), error(at(1, 9, 30), "z", "info"),
        error(at(2, 1, 59), "late"), error(at(2, 2, 30), "after the host went down"),
    ], LOGS)
    snaps = spark.createDataFrame([("a", at(1, 10), line(5, 0.5)), ("a", at(1, 10), line(5, 0.5)), ("a", at(1, 11), "unreadable"), ("b", at(1), line(1, 9))], SNAPS)
    got = sorted(map(tuple, outages.host_outage_report(logs, snaps).collect()))
    assert got == [
        ("a", at(1, 10), at(1, 10), 0.0, 2, at(1, 10), 0.5),
        ("a", at(1, 12), None, None, 0, at(1, 11), None),
        ("a", at(2, 3), at(2, 2), 60.0, 1, at(1, 11), None)]


def test_reboots_between_snapshots(spark):
    snaps = spark.createDataFrame([("a", at(d), line(m, 1)) for d, m in ((1, 50), (2, 50), (3, 40), (4, 45), (5, 10))] + [("a", at(6), "?")], SNAPS)
    logs = spark.createDataFrame([("a", t, "reboot", "p", None, None, m) for t, m in ((at(1), "x"), (at(4), "x"), (at(4), "y"), (at(4), "x"), (at(5), "x"), (at(6), "x"))], LOGS)
    assert sorted(map(tuple, outages.uptime_reboot_mismatch(snaps, logs).collect())) == [
        ("a", at(2), at(3), 50, 40, True, 0, True), ("a", at(3), at(4), 40, 45, False, 2, True), ("a", at(4), at(5), 45, 10, True, 1, False)]
