import datetime as dt

import pytest
from pyspark.sql import Row

from recordflow.operators import fleet as ops
from recordflow.operators import fleet_sql as sql
from recordflow.plans import fleet as plans
from tests.oracle import assert_matches_sql, duck

CASES = [
    (plans.mounted_filesystems, sql.MOUNTED_FILESYSTEMS_SQL),
    (plans.readonly_filesystems, sql.READONLY_FILESYSTEMS_SQL),
    (plans.filesystem_usage, sql.FILESYSTEM_USAGE_SQL),
    (plans.disk_usage_status, sql.DISK_USAGE_STATUS_SQL),
    (plans.inode_usage_status, sql.INODE_USAGE_STATUS_SQL),
    (plans.zombie_processes, sql.ZOMBIE_PROCESSES_SQL),
    (plans.top_processes, sql.TOP_PROCESSES_SQL),
    (plans.recent_host_events, sql.RECENT_HOST_EVENTS_SQL),
    (plans.swap_usage, sql.SWAP_USAGE_SQL),
    (plans.cpu_summary, sql.CPU_SUMMARY_SQL),
    (plans.uptime_and_load, sql.UPTIME_AND_LOAD_SQL),
    (plans.host_inventory, sql.HOST_INVENTORY_SQL),
    (plans.fleet_health_report, sql.FLEET_HEALTH_REPORT_SQL),
    (plans.host_kernel_changes, sql.HOST_KERNEL_CHANGES_SQL),
    (plans.disk_usage_trend, sql.DISK_USAGE_TREND_SQL),
    (plans.disk_full_forecast, sql.DISK_FULL_FORECAST_SQL),
    (plans.host_error_bursts, sql.HOST_ERROR_BURSTS_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, query):
    assert_matches_sql(job(spark, sf001), duck(sf001), query)


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, data_root, job, query):
    odd = f"{data_root}/odd"
    assert_matches_sql(job(spark, odd), duck(odd), query)


def _brute_ancestry(rows):
    parent = {}
    for pid, ppid in sorted(set(rows)):
        parent.setdefault(pid, ppid)
    out = {}
    for pid in parent:
        seen, cur, steps = {pid}, pid, 0
        while parent.get(cur) in parent and parent[cur] not in seen:
            cur = parent[cur]
            seen.add(cur)
            steps += 1
        out[pid] = (steps, cur)
    return out


def test_process_ancestry_matches_brute_force_walk(spark):
    t = dt.datetime(2024, 5, 1)
    pairs = [(1, 0), (2, 1), (3, 2), (4, 2), (10, 11), (11, 12), (12, 10), (20, 99), (21, 20), (3, 1)]
    rows = [Row(host="h", collected_at=t, pid=p, ppid=q, owner="u", stat="S", pcpu=0.0, pmem=0.0, args="x") for p, q in pairs]
    rows.append(Row(host="h", collected_at=t - dt.timedelta(days=1), pid=5, ppid=1, owner="u", stat="S", pcpu=0.0, pmem=0.0, args="x"))
    got = {r.pid: (r.depth, r.root_pid) for r in ops.process_ancestry(spark.createDataFrame(rows)).collect()}
    assert got == _brute_ancestry(pairs)
    assert got[3] == (1, 1)  # smallest ppid of pid 3 is 1
    assert got[10] == (2, 12)  # a cycle ends at the last unvisited process


def test_burst_gap_is_inclusive(spark):
    base = dt.datetime(2024, 3, 1, 12, 0)
    # exactly one gap apart joins; one microsecond more starts a new burst
    ts = [base, base + dt.timedelta(minutes=10), base + dt.timedelta(minutes=20),
          base + dt.timedelta(minutes=30, microseconds=1), base + dt.timedelta(minutes=45)]
    rows = [Row(host="h", ts=t, kind="syslog", program="p", pid=1, level="Error", message=f"m{i}") for i, t in enumerate(ts)]
    df = spark.createDataFrame(rows)
    df = df.withColumn("ts", df["ts"].cast("timestamp_ntz"))
    got = sorted((r.burst_start, r.n_records) for r in ops.host_error_bursts(df).collect())
    assert [n for _, n in got] == [3, 1, 1]


def test_bursts_match_a_brute_force_walk(spark):
    # Random error times for two hosts, with exact repeats and ties, against a plain sorted walk.
    import random

    rng = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for host in ("busy", "quiet"):
        for _ in range(400 if host == "busy" else 40):
            t = base + dt.timedelta(seconds=rng.choice([0, 300, 599, 600, 601, 1200]) + rng.randrange(0, 86_400))
            rows.append((host, t, "syslog", "app", 1, rng.choice(["ERROR", "error"]), f"m{rng.randrange(3)}"))
    rows += rows[:20]
    df = spark.createDataFrame(rows, "host string, ts timestamp_ntz, kind string, program string, pid bigint, level string, message string")
    expected = []
    for host in ("busy", "quiet"):
        distinct = sorted({r for r in rows if r[0] == host})
        times = [r[1] for r in distinct]
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if t - prev > dt.timedelta(minutes=10):
                expected.append((host, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        expected.append((host, start, prev, n))
    got = sorted(tuple(r) for r in ops.host_error_bursts(df).collect())
    assert got == sorted(expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stale_hosts(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_matches_sql(plans.stale_hosts(spark, d), duck(d), sql.STALE_HOSTS_SQL)


def test_stale_hosts_threshold_is_strict(spark):
    t = dt.datetime(2024, 5, 1)
    snaps = spark.createDataFrame(
        [("a", t), ("b", t - dt.timedelta(hours=24)), ("c", t - dt.timedelta(hours=24, seconds=1)), ("c", t - dt.timedelta(days=3))],
        "host string, collected_at timestamp_ntz",
    )
    assert [r.host for r in ops.stale_hosts(snaps).collect()] == ["c"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_growth_outliers_against_a_plain_computation(spark, data_root, folder):
    import statistics

    d = f"{data_root}/{folder}"
    rows = duck(d).sql(
        "SELECT host, mount_point, collected_at, seq, used_kb FROM filesystems "
        "WHERE lower(fs_type) NOT IN ('tmpfs', 'iso9660', 'devtmpfs', 'squashfs')"
    ).fetchall()
    first_row = {}
    for host, mp, t, seq, used in rows:
        k = (host, mp, t)
        cand = (seq, (0,) if used is None else (1, used), used)
        if k not in first_row or cand[:2] < first_row[k][:2]:
            first_row[k] = cand
    series = {}
    for (host, mp, t), (_, _, used) in first_row.items():
        series.setdefault((host, mp), []).append((t, used))
    growth = {}
    for key, pts in series.items():
        pts.sort(key=lambda p: p[0])
        (t0, u0), (t1, u1) = pts[0], pts[-1]
        days = (t1 - t0).total_seconds() / 86400
        if days > 0 and u0 is not None and u1 is not None:
            growth[key] = (u1 - u0) / days
    per_host = {}
    for (host, mp), g in growth.items():
        per_host.setdefault(host, []).append(g)
    expected = set()
    for (host, mp), g in growth.items():
        med = statistics.median(per_host[host])
        if len(per_host[host]) >= 2 and g > 0 and g > 3 * max(med, 0.0):
            expected.add((host, mp))
    got = plans.filesystem_growth_outliers(spark, d).collect()
    assert {(r.host, r.mount_point) for r in got} == expected
    for r in got:
        assert abs(r.growth_kb_per_day - growth[(r.host, r.mount_point)]) <= 1e-6 * abs(r.growth_kb_per_day)
