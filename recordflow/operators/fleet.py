"""Health analysis over telemetry collected from a fleet of hosts.

Inputs are the ``filesystems``, ``processes``, ``host_snapshots`` and
``host_logs`` tables; every output is keyed by ``host``.  "Latest
collection" means a host's rows with its greatest ``collected_at``; it is
found by a partially aggregated per-host maximum matched back on
``(host, collected_at)``, so a host holding most rows is not one task.
Windows are used only over groups bounded by one collection's listing or one
series of collections of a mount point.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recordflow.functions.latest import greatest_per_key, latest_collection

# Filesystem types that hold disk data; compared case-insensitively.
DISK_FS_TYPES = ["ext3", "ext4", "xfs", "gfs", "gfs2", "btrfs"]
# Pseudo and read-only image filesystems left out of usage reports; compared case-insensitively.
PSEUDO_FS_TYPES = ["tmpfs", "iso9660", "devtmpfs", "squashfs"]

CRITICAL, WARNING, HEALTHY, UNAVAILABLE = "CRITICAL", "WARNING", "OK/HEALTHY", "UNAVAILABLE"


def percent(col: Column) -> Column:
    """A reading like ``87%`` as an integer; NULL when it is not a whole number."""
    t = F.regexp_replace(col, "%", "")
    return F.when(t.rlike(r"\A[0-9]+\z"), t.try_cast("int"))


def band(pct: Column, warn: int = 85, crit: int = 95) -> Column:
    return (
        F.when(pct >= crit, F.lit(CRITICAL))
        .when(pct >= warn, F.lit(WARNING))
        .when(pct.isNotNull(), F.lit(HEALTHY))
    )


def _mounted(latest: DataFrame) -> DataFrame:
    """Disk filesystems among rows of latest collections, no loop devices, first row per device."""
    rows = latest.where(F.lower("fs_type").isin(DISK_FS_TYPES) & ~F.col("device").contains("loop"))
    first = greatest_per_key(
        rows.select("host", "device", "seq", "mount_point", "fs_type", "options"), ["host", "device"], ["seq"],
        smallest=True,
    )
    return first.select("host", "device", "mount_point", "fs_type", "options")


def mounted_filesystems(fs: DataFrame) -> DataFrame:
    """Disk filesystems of each host's latest collection, no loop devices, first row per device."""
    return _mounted(latest_collection(fs))


def readonly_filesystems(fs: DataFrame) -> DataFrame:
    """Mounted disk filesystems whose options include exactly ``ro``."""
    m = mounted_filesystems(fs)
    return m.where(F.array_contains(F.split("options", ","), "ro")).select("host", "device", "mount_point", "options")


def _real(latest: DataFrame) -> DataFrame:
    """Real (not pseudo) filesystems among rows of latest collections, first row per device."""
    rows = latest.where(~F.lower("fs_type").isin(PSEUDO_FS_TYPES))
    return greatest_per_key(
        rows.select("host", "device", "seq", "mount_point", "fs_type", "disk_pct", "inode_pct"),
        ["host", "device"], ["seq"], smallest=True,
    )


def _real_latest(fs: DataFrame) -> DataFrame:
    return _real(latest_collection(fs))


def filesystem_usage(fs: DataFrame) -> DataFrame:
    """Real filesystems of the latest collection with use in percent, ranked per host by use."""
    rows = _real_latest(fs).withColumn("used_pct", percent(F.col("disk_pct")))
    w = Window.partitionBy("host").orderBy(F.col("used_pct").asc_nulls_last(), F.col("device"))
    return rows.select(
        "host", "device", "mount_point", "fs_type", "used_pct", F.row_number().over(w).cast("int").alias("rank")
    )


def disk_usage_status(fs: DataFrame, warn: int = 85, crit: int = 95) -> DataFrame:
    rows = _real_latest(fs).withColumn("used_pct", percent(F.col("disk_pct")))
    return rows.select("host", "device", "mount_point", "used_pct", band(F.col("used_pct"), warn, crit).alias("status"))


def inode_usage_status(fs: DataFrame, warn: int = 85, crit: int = 95) -> DataFrame:
    rows = _real_latest(fs).withColumn("inode_used_pct", percent(F.col("inode_pct")))
    p = F.col("inode_used_pct")
    status = F.when(p.isNull(), F.lit(UNAVAILABLE)).otherwise(band(p, warn, crit))
    return rows.select("host", "device", "mount_point", "inode_used_pct", status.alias("status"))


def _latest_processes(procs: DataFrame) -> DataFrame:
    return latest_collection(procs).dropDuplicates()


def zombie_processes(procs: DataFrame) -> DataFrame:
    """Zombies (state starting with ``Z``) of the latest collection, with the host's zombie count."""
    z = _latest_processes(procs).where(F.col("stat").startswith("Z"))
    n = z.groupBy("host").agg(F.count(F.lit(1)).alias("n_zombies"))
    return z.join(n, "host").select("host", "pid", "ppid", "owner", "stat", "args", "n_zombies")


def top_processes(procs: DataFrame, metrics: Sequence[str] = ("pmem", "pcpu"), k: int = 5) -> DataFrame:
    """Top ``k`` processes of the latest collection per host and metric.

    The filter on ``row_number`` becomes a per-group limit that Spark also
    applies before the shuffle, so only k rows per host and metric move.
    """
    p = _latest_processes(procs)
    long = p.unpivot(["host", "pid", "ppid", "owner", "stat", "args"], list(metrics), "metric", "value")
    w = Window.partitionBy("host", "metric").orderBy(
        F.col("value").desc(), "pid", "args", "owner", "stat", "ppid"
    )
    ranked = long.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("host", "metric", F.col("rank").cast("int").alias("rank"), "pid", "value", "args")


def recent_host_events(logs: DataFrame, kinds: Sequence[str] = ("reboot", "shutdown"), k: int = 3) -> DataFrame:
    """Latest ``k`` records of each kind per host, newest first, ties by message."""
    rows = logs.where(F.col("kind").isin(list(kinds))).dropDuplicates()
    w = Window.partitionBy("host", "kind").orderBy(F.col("ts").desc(), F.col("message"))
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("host", "kind", F.col("rank").cast("int").alias("rank"), "ts", "message")


def latest_snapshots(snaps: DataFrame) -> DataFrame:
    """One snapshot per host: the one with the greatest collected_at."""
    return greatest_per_key(snaps, ["host"], ["collected_at"])


def _kb(meminfo: Column, name: str) -> Column:
    v = F.regexp_extract(meminfo, rf"(?m)^[ \t]*{name}:[ \t]+([0-9]+)", 1)
    return F.when(v != "", v.try_cast("double"))


def swap_usage(snaps: DataFrame) -> DataFrame:
    s = latest_snapshots(snaps.select("host", "collected_at", "meminfo"))
    total, free = _kb(F.col("meminfo"), "SwapTotal"), _kb(F.col("meminfo"), "SwapFree")
    return s.select(
        "host",
        (total / 1024).alias("swap_total_mib"), (total / 1048576).alias("swap_total_gib"),
        (free / 1024).alias("swap_free_mib"), (free / 1048576).alias("swap_free_gib"),
    )


def cpu_summary(snaps: DataFrame) -> DataFrame:
    cols = ["host", "collected_at", "cpu_usr", "cpu_sys", "cpu_iowait", "cpu_idle"]
    return latest_snapshots(snaps.select(*cols))


# Uptime span: optional "D day(s)," then "H:MM" or "M min", up to the comma before the user count.
_SPAN = r"up[ \t]+(?:([0-9]+)[ \t]+days?,[ \t]*)?(?:([0-9]+):([0-9]{2})|([0-9]+)[ \t]+min)[ \t]*,"
_LOAD = r"load average:[ \t]*([^,\s]*)(?:,[ \t]*([^,\s]*))?(?:,[ \t]*([^,\s]*))?"


def uptime_minutes(uptime: Column) -> Column:
    def part(i: int) -> Column:
        g = F.regexp_extract(uptime, _SPAN, i)
        return F.when(g != "", g.cast("bigint")).otherwise(F.lit(0).cast("bigint"))

    matched = uptime.rlike(_SPAN)
    total = part(1) * 1440 + part(2) * 60 + part(3) + part(4)
    return F.when(matched, total)


def load_average(uptime: Column, i: int) -> Column:
    """The first, second or third load average of an uptime line."""
    return F.regexp_extract(uptime, _LOAD, i).try_cast("double")


def uptime_and_load(snaps: DataFrame) -> DataFrame:
    s = latest_snapshots(snaps.select("host", "collected_at", "uptime"))
    u = F.col("uptime")
    return s.select(
        "host", uptime_minutes(u).alias("uptime_minutes"),
        load_average(u, 1).alias("load_1"), load_average(u, 2).alias("load_5"), load_average(u, 3).alias("load_15"),
    )


def _os_value(text: Column, key: str) -> Column:
    line = F.regexp_extract(text, rf"(?m)^{key}=(.*)$", 1)
    has = text.rlike(rf"(?m)^{key}=")
    unquoted = F.regexp_replace(line, r'^"(.*)"$', "$1")
    return F.when(has, unquoted)


def host_inventory(snaps: DataFrame) -> DataFrame:
    s = latest_snapshots(snaps.select("host", "collected_at", "os_release", "kernel", "arch"))
    return s.select(
        "host",
        _os_value(F.col("os_release"), "NAME").alias("os_name"),
        _os_value(F.col("os_release"), "VERSION").alias("os_version"),
        "kernel",
        F.when(F.col("arch") == "x86_64", F.lit(64)).otherwise(F.lit(32)).cast("int").alias("bits"),
    )


def _worst(status: Column, order: Sequence[str]) -> Column:
    """Severity rank for ``max``: later entries of ``order`` are worse."""
    expr = F.lit(None).cast("int")
    for i, s in enumerate(order):
        expr = F.when(status == s, F.lit(i)).otherwise(expr)
    return expr


def _unrank(rank: Column, order: Sequence[str]) -> Column:
    expr = F.lit(None).cast("string")
    for i, s in enumerate(order):
        expr = F.when(rank == i, F.lit(s)).otherwise(expr)
    return expr


def fleet_health_report(fs: DataFrame, procs: DataFrame, snaps: DataFrame, logs: DataFrame) -> DataFrame:
    """One row per host: worst bands, read-only and zombie counts, swap, load, uptime and last reboot.

    Each input is first reduced to one row per host (disk and inode bands in
    one pass, read-only mounts from the same latest listing, swap, load and
    uptime from one latest snapshot), so the final left joins are between
    per-host tables.
    """
    disk_order = [HEALTHY, WARNING, CRITICAL]
    inode_order = [UNAVAILABLE, HEALTHY, WARNING, CRITICAL]
    latest_fs = latest_collection(fs)
    real = _real(latest_fs)
    disk_status = band(percent(F.col("disk_pct")))
    inode_pct = percent(F.col("inode_pct"))
    inode_status = F.when(inode_pct.isNull(), F.lit(UNAVAILABLE)).otherwise(band(inode_pct))
    bands = real.groupBy("host").agg(
        F.max(_worst(disk_status, disk_order)).alias("_d"), F.max(_worst(inode_status, inode_order)).alias("_i")
    )
    readonly = F.array_contains(F.split("options", ","), "ro")
    ro = _mounted(latest_fs).where(readonly).groupBy("host").agg(F.count(F.lit(1)).alias("n_readonly"))
    zombies = (
        _latest_processes(procs).where(F.col("stat").startswith("Z"))
        .groupBy("host").agg(F.count(F.lit(1)).alias("n_zombies"))
    )
    reboot = logs.where(F.col("kind") == "reboot").groupBy("host").agg(F.max("ts").alias("last_reboot"))
    # Every host has exactly one latest snapshot: it gives the host list, swap, load and uptime at once.
    latest = latest_snapshots(snaps.select("host", "collected_at", "meminfo", "uptime"))
    j = latest.select(
        "host", (_kb(F.col("meminfo"), "SwapFree") / 1024).alias("swap_free_mib"),
        load_average(F.col("uptime"), 1).alias("load_1"),
        uptime_minutes(F.col("uptime")).alias("uptime_minutes"),
    )
    for part in (bands, ro, zombies, reboot):
        j = j.join(part, "host", "left")
    return j.select(
        "host",
        _unrank(F.col("_d"), disk_order).alias("worst_disk_status"),
        _unrank(F.col("_i"), inode_order).alias("worst_inode_status"),
        F.coalesce("n_readonly", F.lit(0)).cast("bigint").alias("n_readonly"),
        F.coalesce("n_zombies", F.lit(0)).cast("bigint").alias("n_zombies"),
        "swap_free_mib", "load_1", "uptime_minutes", "last_reboot",
    )


def host_kernel_changes(snaps: DataFrame) -> DataFrame:
    """Snapshots whose kernel differs from the host's previous snapshot."""
    s = snaps.select("host", "collected_at", "kernel").dropDuplicates(["host", "collected_at"])
    w = Window.partitionBy("host").orderBy("collected_at")
    prev = s.withColumn("previous_kernel", F.lag("kernel").over(w))
    return prev.where(F.col("previous_kernel").isNotNull() & (F.col("previous_kernel") != F.col("kernel"))).select(
        "host", "collected_at", "previous_kernel", "kernel"
    )


def _real_points(fs: DataFrame) -> DataFrame:
    rows = fs.where(~F.lower("fs_type").isin(PSEUDO_FS_TYPES)).select(
        "host", "collected_at", "mount_point", "seq", "used_kb", "size_kb", "disk_pct"
    )
    return greatest_per_key(rows, ["host", "collected_at", "mount_point"], ["seq"], smallest=True)


def disk_usage_trend(fs: DataFrame) -> DataFrame:
    """Disk use per host, mount point and collection, with the change since the previous collection."""
    pts = _real_points(fs)
    w = Window.partitionBy("host", "mount_point").orderBy("collected_at")
    return pts.select(
        "host", "mount_point", "collected_at", "used_kb",
        (F.col("used_kb") - F.lag("used_kb").over(w)).alias("delta_kb"),
    )


def disk_full_forecast(fs: DataFrame, min_points: int = 3) -> DataFrame:
    """Least-squares growth of used space per mount point and days until full.

    Sums for the fit are gathered by a partially aggregated group-by; the
    latest point's free space comes from the same aggregation via ``max_by``.
    """
    pts = _real_points(fs)
    epoch = F.expr("TIMESTAMP_NTZ '2024-01-01 00:00:00'")
    x = F.timestamp_diff("MICROSECOND", epoch, F.col("collected_at")).cast("double") / F.lit(86_400_000_000.0)
    y = F.col("used_kb").cast("double")
    g = pts.select("host", "mount_point", "collected_at", x.alias("x"), y.alias("y"),
                   (F.col("size_kb") - F.col("used_kb")).alias("free_kb"))
    agg = g.groupBy("host", "mount_point").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.covar_pop("x", "y").alias("_cxy"),
        F.var_pop("x").alias("_vx"),
        F.max_by("free_kb", "collected_at").alias("_free"),
    )
    slope = F.when(F.col("_vx") > 0, F.col("_cxy") / F.col("_vx"))
    out = agg.where(F.col("n_points") >= min_points).withColumn("slope_kb_per_day", slope)
    return out.select(
        "host", "mount_point", "n_points", "slope_kb_per_day",
        F.when(F.col("slope_kb_per_day") > 0, F.col("_free") / F.col("slope_kb_per_day")).alias("days_to_full"),
    )


def _walk_tree(pdf: pd.DataFrame) -> pd.DataFrame:
    """Depth and topmost ancestor of each process of one host's process listing.

    A pid listed more than once takes its smallest parent.  Each process is
    visited once: results already found for its parent are reused.  In a loop
    of parents the walk ends before it would repeat a process.
    """
    pdf = pdf.groupby("pid", as_index=False, sort=False).agg(host=("host", "first"), ppid=("ppid", "min"))
    parent = dict(zip(pdf["pid"].tolist(), pdf["ppid"].tolist()))
    found: dict[int, tuple[int, int]] = {}
    for pid in parent:
        path: dict[int, int] = {}  # processes of this walk with their place in it
        cur = pid
        while cur in parent and cur not in found and cur not in path:
            path[cur] = len(path)
            cur = parent[cur]
        walked = list(path)
        if cur in path:
            loop = walked[path[cur]:]
            found.update({p: (len(loop) - 1, loop[i - 1]) for i, p in enumerate(loop)})
            walked = walked[:path[cur]]
        elif cur not in found:
            top = walked.pop()
            found[top] = (0, top)
        for p in reversed(walked):
            depth_above, top = found[parent[p]]
            found[p] = (depth_above + 1, top)
    depth, root = zip(*(found[p] for p in pdf["pid"].tolist())) if len(pdf) else ((), ())
    return pd.DataFrame({
        "host": pdf["host"], "pid": pdf["pid"], "ppid": pdf["ppid"],
        "depth": pd.Series(depth, dtype="int32"), "root_pid": pd.Series(root, dtype="int64"),
    })


def process_ancestry(procs: DataFrame) -> DataFrame:
    """Depth in the process tree and topmost ancestor of every process of the latest collection.

    A walk follows parents within one host's latest listing, so each group is
    bounded by the size of a single process listing.
    """
    p = latest_collection(procs).select("host", "pid", "ppid")
    return p.groupBy("host").applyInPandas(
        _walk_tree, "host string, pid bigint, ppid bigint, depth int, root_pid bigint"
    )


def error_records(logs: DataFrame) -> DataFrame:
    return logs.where((F.col("kind") == "syslog") & (F.lower("level") == "error"))


def host_error_bursts(logs: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """Runs of error records per host in which each follows the previous by at most the gap.

    Time is cut into buckets one gap wide.  Two records in the same bucket
    are at most a gap apart, so a bucket never splits a burst: each bucket is
    reduced to ``(first, last, count)`` by a partially aggregated group-by,
    which collapses a host writing most records on the map side.  Bursts are
    then stitched from consecutive buckets per host (a new burst starts
    where a bucket begins more than a gap after the previous one ends); a
    host has at most one bucket per gap of its time span, so that window is
    bounded by time, not by row count.  Exact repeated rows count once.
    """
    gap_us = gap_minutes * 60 * 1_000_000
    rows = error_records(logs).dropDuplicates().select("host", "ts")
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    bucket = F.floor(F.timestamp_diff("MICROSECOND", epoch, F.col("ts")) / F.lit(gap_us))
    per_bucket = rows.groupBy("host", bucket.alias("_b")).agg(
        F.min("ts").alias("_first"), F.max("ts").alias("_last"), F.count(F.lit(1)).alias("_n")
    )
    w = Window.partitionBy("host").orderBy("_first")
    prev_last = F.lag("_last").over(w)
    opens = F.when(prev_last.isNull() | (F.timestamp_diff("MICROSECOND", prev_last, F.col("_first")) > gap_us), 1).otherwise(0)
    burst = F.sum(opens).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        per_bucket.withColumn("_burst", burst)
        .groupBy("host", "_burst")
        .agg(F.min("_first").alias("burst_start"), F.max("_last").alias("burst_end"), F.sum("_n").alias("n_records"))
        .select("host", "burst_start", "burst_end", F.col("n_records").cast("bigint").alias("n_records"))
    )

def stale_hosts(snaps: DataFrame, max_age_hours: float = 24.0) -> DataFrame:
    """Hosts whose newest snapshot is more than ``max_age_hours`` behind the fleet's newest collection.

    The per-host maximum is partially aggregated; the fleet maximum is a
    scalar subquery over those per-host rows, evaluated once.
    """
    per_host = snaps.groupBy("host").agg(F.max("collected_at").alias("last_collected_at"))
    fleet_latest = per_host.agg(F.max("last_collected_at")).scalar()
    j = per_host.withColumn("fleet_latest_at", fleet_latest)
    behind = F.timestamp_diff("MICROSECOND", F.col("last_collected_at"), F.col("fleet_latest_at")).cast("double") / 3.6e9
    return j.select("host", "last_collected_at", "fleet_latest_at", behind.alias("hours_behind")).where(
        F.col("hours_behind") > max_age_hours
    )


def filesystem_growth_outliers(fs: DataFrame, factor: float = 3.0) -> DataFrame:
    """Filesystems growing more than ``factor`` times faster than the median filesystem of their host.

    Growth is the change in used KB per day between a filesystem's first and
    last collection (real filesystems, first listing row per collection).
    The first and last readings are partially aggregated ``min``/``max``
    structs per mount point; the median is exact over one host's
    filesystems, a group bounded by one listing.  Only growing filesystems
    of hosts with at least two measured filesystems are judged.
    """
    real = fs.where(~F.lower("fs_type").isin(PSEUDO_FS_TYPES))
    per_reading = real.groupBy("host", "mount_point", "collected_at").agg(
        F.min(F.struct("seq", "used_kb")).alias("_r")
    )
    point = F.struct("collected_at", F.col("_r.used_kb").alias("used_kb"))
    ends = per_reading.groupBy("host", "mount_point").agg(F.min(point).alias("_a"), F.max(point).alias("_b"))
    days = F.timestamp_diff("MICROSECOND", F.col("_a.collected_at"), F.col("_b.collected_at")).cast("double") / 8.64e10
    growth = ends.where(days > 0).select(
        "host", "mount_point", ((F.col("_b.used_kb") - F.col("_a.used_kb")) / days).alias("growth_kb_per_day")
    ).where(F.col("growth_kb_per_day").isNotNull())
    w = Window.partitionBy("host")
    judged = growth.select(
        "*", F.median("growth_kb_per_day").over(w).alias("host_median_kb_per_day"), F.count(F.lit(1)).over(w).alias("_n")
    )
    return judged.where(
        (F.col("_n") >= 2) & (F.col("growth_kb_per_day") > 0)
        & (F.col("growth_kb_per_day") > factor * F.greatest(F.col("host_median_kb_per_day"), F.lit(0.0)))
    ).select("host", "mount_point", "growth_kb_per_day", "host_median_kb_per_day")
