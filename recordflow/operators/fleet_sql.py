"""Reference SQL (DuckDB dialect) for the fleet health queries."""

_LATEST_FS = """
latest_fs AS (
  SELECT f.* FROM filesystems f
  JOIN (SELECT host, max(collected_at) AS m FROM filesystems GROUP BY host) l
    ON f.host = l.host AND f.collected_at = l.m)
"""

_REAL = "WITH " + _LATEST_FS + """,
real_fs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY host, device ORDER BY seq) AS rn FROM latest_fs
    WHERE lower(fs_type) NOT IN ('tmpfs', 'iso9660', 'devtmpfs', 'squashfs')) WHERE rn = 1),
pct AS (
  SELECT *,
    CASE WHEN regexp_full_match(replace(disk_pct, '%', ''), '[0-9]+') THEN TRY_CAST(replace(disk_pct, '%', '') AS INTEGER) END AS used_pct,
    CASE WHEN regexp_full_match(replace(inode_pct, '%', ''), '[0-9]+') THEN TRY_CAST(replace(inode_pct, '%', '') AS INTEGER) END AS inode_used_pct
  FROM real_fs)
"""

_MOUNTED = "WITH " + _LATEST_FS + """,
mounted AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY host, device ORDER BY seq) AS rn FROM latest_fs
    WHERE lower(fs_type) IN ('ext3', 'ext4', 'xfs', 'gfs', 'gfs2', 'btrfs') AND device NOT LIKE '%loop%') WHERE rn = 1)
"""

MOUNTED_FILESYSTEMS_SQL = _MOUNTED + "SELECT host, device, mount_point, fs_type, options FROM mounted"

READONLY_FILESYSTEMS_SQL = _MOUNTED + """
SELECT host, device, mount_point, options FROM mounted WHERE list_contains(string_split(options, ','), 'ro')
"""

FILESYSTEM_USAGE_SQL = _REAL + """
SELECT host, device, mount_point, fs_type, used_pct,
  CAST(row_number() OVER (PARTITION BY host ORDER BY used_pct ASC NULLS LAST, device) AS INTEGER) AS rank
FROM pct
"""

DISK_USAGE_STATUS_SQL = _REAL + """
SELECT host, device, mount_point, used_pct,
  CASE WHEN used_pct >= 95 THEN 'CRITICAL' WHEN used_pct >= 85 THEN 'WARNING'
       WHEN used_pct IS NOT NULL THEN 'OK/HEALTHY' END AS status
FROM pct
"""

INODE_USAGE_STATUS_SQL = _REAL + """
SELECT host, device, mount_point, inode_used_pct,
  CASE WHEN inode_used_pct IS NULL THEN 'UNAVAILABLE' WHEN inode_used_pct >= 95 THEN 'CRITICAL'
       WHEN inode_used_pct >= 85 THEN 'WARNING' ELSE 'OK/HEALTHY' END AS status
FROM pct
"""

_LATEST_PROCS = """
WITH lp AS (
  SELECT DISTINCT p.* FROM processes p
  JOIN (SELECT host, max(collected_at) AS m FROM processes GROUP BY host) l
    ON p.host = l.host AND p.collected_at = l.m)
"""

ZOMBIE_PROCESSES_SQL = _LATEST_PROCS + """
SELECT host, pid, ppid, owner, stat, args, count(*) OVER (PARTITION BY host) AS n_zombies
FROM lp WHERE starts_with(stat, 'Z')
"""

TOP_PROCESSES_SQL = _LATEST_PROCS + """,
long AS (
  SELECT host, 'pmem' AS metric, pid, ppid, owner, stat, args, pmem AS value FROM lp
  UNION ALL
  SELECT host, 'pcpu' AS metric, pid, ppid, owner, stat, args, pcpu AS value FROM lp),
r AS (
  SELECT *, row_number() OVER (PARTITION BY host, metric ORDER BY value DESC, pid, args, owner, stat, ppid) AS rk FROM long)
SELECT host, metric, CAST(rk AS INTEGER) AS rank, pid, value, args FROM r WHERE rk <= 5
"""

RECENT_HOST_EVENTS_SQL = """
WITH e AS (SELECT DISTINCT * FROM host_logs WHERE kind IN ('reboot', 'shutdown')),
r AS (SELECT *, row_number() OVER (PARTITION BY host, kind ORDER BY ts DESC, message) AS rk FROM e)
SELECT host, kind, CAST(rk AS INTEGER) AS rank, ts, message FROM r WHERE rk <= 3
"""

_LATEST_SNAP = """
WITH ls AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY host ORDER BY collected_at DESC) AS rn FROM host_snapshots)
  WHERE rn = 1)
"""

SWAP_USAGE_SQL = _LATEST_SNAP + """,
kb AS (
  SELECT host,
    TRY_CAST(nullif(regexp_extract(meminfo, '(?m)^[ \t]*SwapTotal:[ \t]+([0-9]+)', 1), '') AS DOUBLE) AS t,
    TRY_CAST(nullif(regexp_extract(meminfo, '(?m)^[ \t]*SwapFree:[ \t]+([0-9]+)', 1), '') AS DOUBLE) AS f
  FROM ls)
SELECT host, t / 1024 AS swap_total_mib, t / 1048576 AS swap_total_gib, f / 1024 AS swap_free_mib, f / 1048576 AS swap_free_gib
FROM kb
"""

CPU_SUMMARY_SQL = _LATEST_SNAP + "SELECT host, collected_at, cpu_usr, cpu_sys, cpu_iowait, cpu_idle FROM ls"

_SPAN = "up[ \t]+(?:([0-9]+)[ \t]+days?,[ \t]*)?(?:([0-9]+):([0-9]{2})|([0-9]+)[ \t]+min)[ \t]*,"


def _g(i: int) -> str:
    return f"coalesce(TRY_CAST(nullif(regexp_extract(uptime, '{_SPAN}', {i}), '') AS BIGINT), 0)"


UPTIME_AND_LOAD_SQL = _LATEST_SNAP + f"""
SELECT host,
  CASE WHEN regexp_matches(uptime, '{_SPAN}') THEN {_g(1)} * 1440 + {_g(2)} * 60 + {_g(3)} + {_g(4)} END AS uptime_minutes,
  TRY_CAST(trim(split_part(split_part(uptime, 'load average:', 2), ',', 1)) AS DOUBLE) AS load_1,
  TRY_CAST(trim(split_part(split_part(uptime, 'load average:', 2), ',', 2)) AS DOUBLE) AS load_5,
  TRY_CAST(trim(split_part(split_part(uptime, 'load average:', 2), ',', 3)) AS DOUBLE) AS load_15
FROM ls
"""

HOST_INVENTORY_SQL = _LATEST_SNAP + """
SELECT host,
  CASE WHEN regexp_matches(os_release, '(?m)^NAME=')
    THEN regexp_replace(regexp_extract(os_release, '(?m)^NAME=(.*)$', 1), '^"(.*)"$', '\\1') END AS os_name,
  CASE WHEN regexp_matches(os_release, '(?m)^VERSION=')
    THEN regexp_replace(regexp_extract(os_release, '(?m)^VERSION=(.*)$', 1), '^"(.*)"$', '\\1') END AS os_version,
  kernel, CASE WHEN arch = 'x86_64' THEN 64 ELSE 32 END::INTEGER AS bits
FROM ls
"""

HOST_KERNEL_CHANGES_SQL = """
WITH s AS (SELECT DISTINCT host, collected_at, kernel FROM host_snapshots),
l AS (SELECT *, lag(kernel) OVER (PARTITION BY host ORDER BY collected_at) AS previous_kernel FROM s)
SELECT host, collected_at, previous_kernel, kernel FROM l WHERE previous_kernel IS NOT NULL AND previous_kernel <> kernel
"""

_POINTS = """
WITH pts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY host, collected_at, mount_point ORDER BY seq) AS rn FROM filesystems
    WHERE lower(fs_type) NOT IN ('tmpfs', 'iso9660', 'devtmpfs', 'squashfs')) WHERE rn = 1)
"""

DISK_USAGE_TREND_SQL = _POINTS + """
SELECT host, mount_point, collected_at, used_kb,
  used_kb - lag(used_kb) OVER (PARTITION BY host, mount_point ORDER BY collected_at) AS delta_kb
FROM pts
"""

DISK_FULL_FORECAST_SQL = _POINTS + """,
xy AS (
  SELECT host, mount_point, collected_at,
    (epoch_us(collected_at) - epoch_us(TIMESTAMP '2024-01-01')) / 86400000000.0 AS x, used_kb::DOUBLE AS y,
    size_kb - used_kb AS free_kb FROM pts),
s AS (
  SELECT host, mount_point, count(*)::BIGINT AS n_points, avg(x) AS mx, avg(y) AS my, arg_max(free_kb, collected_at) AS free_kb
  FROM xy GROUP BY host, mount_point HAVING count(*) >= 3),
f AS (
  SELECT s.host, s.mount_point, s.n_points, s.free_kb,
    CASE WHEN sum((x - mx) * (x - mx)) > 0 THEN sum((x - mx) * (y - my)) / sum((x - mx) * (x - mx)) END AS slope
  FROM s JOIN xy USING (host, mount_point)
  GROUP BY s.host, s.mount_point, s.n_points, s.free_kb)
SELECT host, mount_point, n_points, slope AS slope_kb_per_day,
  CASE WHEN slope > 0 THEN free_kb / slope END AS days_to_full
FROM f
"""


HOST_ERROR_BURSTS_SQL = """
WITH e AS (
  SELECT host, ts FROM (SELECT DISTINCT * FROM host_logs WHERE kind = 'syslog' AND lower(level) = 'error')),
g AS (
  SELECT host, ts,
    CASE WHEN lag(ts) OVER (PARTITION BY host ORDER BY ts) IS NULL
      OR ts - lag(ts) OVER (PARTITION BY host ORDER BY ts) > INTERVAL 10 MINUTE THEN 1 ELSE 0 END AS start
  FROM e),
b AS (SELECT host, ts, sum(start) OVER (PARTITION BY host ORDER BY ts ROWS UNBOUNDED PRECEDING) AS burst FROM g)
SELECT host, min(ts) AS burst_start, max(ts) AS burst_end, count(*)::BIGINT AS n_records FROM b GROUP BY host, burst
"""

FLEET_HEALTH_REPORT_SQL = f"""
WITH hosts AS (SELECT DISTINCT host FROM host_snapshots),
d AS (SELECT host, max(CASE status WHEN 'OK/HEALTHY' THEN 0 WHEN 'WARNING' THEN 1 WHEN 'CRITICAL' THEN 2 END) AS r
      FROM ({DISK_USAGE_STATUS_SQL}) GROUP BY host),
i AS (SELECT host, max(CASE status WHEN 'UNAVAILABLE' THEN 0 WHEN 'OK/HEALTHY' THEN 1 WHEN 'WARNING' THEN 2
      WHEN 'CRITICAL' THEN 3 END) AS r FROM ({INODE_USAGE_STATUS_SQL}) GROUP BY host),
ro AS (SELECT host, count(*) AS n FROM ({READONLY_FILESYSTEMS_SQL}) GROUP BY host),
z AS (SELECT host, count(*) AS n FROM ({ZOMBIE_PROCESSES_SQL}) GROUP BY host),
sw AS ({SWAP_USAGE_SQL}),
up AS ({UPTIME_AND_LOAD_SQL}),
rb AS (SELECT host, max(ts) AS last_reboot FROM host_logs WHERE kind = 'reboot' GROUP BY host)
SELECT h.host,
  CASE d.r WHEN 0 THEN 'OK/HEALTHY' WHEN 1 THEN 'WARNING' WHEN 2 THEN 'CRITICAL' END AS worst_disk_status,
  CASE i.r WHEN 0 THEN 'UNAVAILABLE' WHEN 1 THEN 'OK/HEALTHY' WHEN 2 THEN 'WARNING' WHEN 3 THEN 'CRITICAL' END AS worst_inode_status,
  coalesce(ro.n, 0)::BIGINT AS n_readonly, coalesce(z.n, 0)::BIGINT AS n_zombies,
  sw.swap_free_mib, up.load_1, up.uptime_minutes, rb.last_reboot
FROM hosts h LEFT JOIN d USING (host) LEFT JOIN i USING (host) LEFT JOIN ro USING (host) LEFT JOIN z USING (host)
  LEFT JOIN sw USING (host) LEFT JOIN up USING (host) LEFT JOIN rb USING (host)
"""

STALE_HOSTS_SQL = """
WITH h AS (SELECT host, max(collected_at) AS last_collected_at FROM host_snapshots GROUP BY host),
f AS (SELECT max(last_collected_at) AS fleet_latest_at FROM h)
SELECT host, last_collected_at, fleet_latest_at,
  (epoch_us(fleet_latest_at) - epoch_us(last_collected_at)) / 3600000000.0 AS hours_behind
FROM h, f
WHERE (epoch_us(fleet_latest_at) - epoch_us(last_collected_at)) / 3600000000.0 > 24
"""

HOST_OUTAGE_REPORT_SQL = """
WITH l AS (SELECT DISTINCT * FROM host_logs),
b AS (SELECT DISTINCT host, ts FROM l WHERE kind = 'reboot'),
p AS (SELECT *, lag(ts) OVER (PARTITION BY host ORDER BY ts) AS previous FROM b),
d AS (
  SELECT host, ts, (SELECT max(s.ts) FROM l s WHERE s.host = p.host AND s.kind = 'shutdown' AND s.ts <= p.ts
    AND (p.previous IS NULL OR s.ts > p.previous)) AS down_at FROM p),
m AS (SELECT *, coalesce(down_at, ts) AS moment FROM d),
s AS (
  SELECT m.host, m.ts, max(h.collected_at) AS last_seen_at,
    arg_max(TRY_CAST(trim(split_part(split_part(h.uptime, 'load average:', 2), ',', 1)) AS DOUBLE), h.collected_at) AS load_1
  FROM m JOIN host_snapshots h ON h.host = m.host AND h.collected_at <= m.moment GROUP BY m.host, m.ts)
SELECT m.host, m.ts AS rebooted_at, m.down_at, (epoch_us(m.ts) - epoch_us(m.down_at)) / 60000000.0 AS outage_minutes,
  (SELECT count(*) FROM l e WHERE e.host = m.host AND e.kind = 'syslog' AND upper(e.level) = 'ERROR'
    AND e.ts >= m.moment - INTERVAL 60 MINUTE AND e.ts < m.moment)::BIGINT AS n_errors,
  s.last_seen_at, s.load_1
FROM m LEFT JOIN s ON s.host = m.host AND s.ts = m.ts
"""

UPTIME_REBOOT_MISMATCH_SQL = f"""
WITH u AS (
  SELECT DISTINCT host, collected_at, {_g(1)} * 1440 + {_g(2)} * 60 + {_g(3)} + {_g(4)} AS uptime_minutes
  FROM host_snapshots WHERE regexp_matches(uptime, '{_SPAN}')),
i AS (
  SELECT host, lag(collected_at) OVER w AS previous_at, collected_at, lag(uptime_minutes) OVER w AS previous_uptime_minutes, uptime_minutes
  FROM u WINDOW w AS (PARTITION BY host ORDER BY collected_at)),
b AS (SELECT DISTINCT * FROM host_logs WHERE kind = 'reboot'),
n AS (
  SELECT *, uptime_minutes < previous_uptime_minutes AS uptime_fell,
    (SELECT count(*) FROM b WHERE b.host = i.host AND b.ts > i.previous_at AND b.ts <= i.collected_at)::BIGINT AS n_logged_reboots
  FROM i WHERE previous_at IS NOT NULL)
SELECT *, uptime_fell <> (n_logged_reboots > 0) AS mismatch FROM n WHERE uptime_fell OR n_logged_reboots > 0
"""

FLEET_AVAILABILITY_SQL = f"""
WITH r AS ({HOST_OUTAGE_REPORT_SQL}),
t AS (SELECT min(ts) AS begins, max(ts) AS ends FROM host_logs),
months AS (
  SELECT unnest(generate_series(date_trunc('month', begins), ends, INTERVAL 1 MONTH)) AS m, begins, ends FROM t),
o AS (
  SELECT host, down_at, rebooted_at AS up_at FROM r WHERE down_at IS NOT NULL
  UNION ALL
  SELECT host, max(ts), (SELECT ends FROM t) FROM host_logs s
  WHERE kind = 'shutdown' AND NOT EXISTS (SELECT 1 FROM r WHERE r.host = s.host AND r.rebooted_at >= s.ts)
  GROUP BY host),
d AS (
  SELECT h.host, m, begins, ends, coalesce((
    SELECT sum(epoch_us(least(o.up_at, m + INTERVAL 1 MONTH)) - epoch_us(greatest(o.down_at, m))) FROM o
    WHERE o.host = h.host AND o.down_at < m + INTERVAL 1 MONTH AND o.up_at > m), 0) / 60000000.0 AS down_minutes,
    epoch_us(least(ends, m + INTERVAL 1 MONTH)) - epoch_us(greatest(begins, m)) AS length
  FROM (SELECT DISTINCT host FROM host_logs) h, months)
SELECT host, m::DATE AS month,
  (SELECT count(*) FROM r WHERE r.host = d.host AND date_trunc('month', rebooted_at) = m)::BIGINT AS n_reboots,
  down_minutes, CASE WHEN length > 0 THEN 100 - 100 * down_minutes / (length / 60000000.0) END AS availability_pct
FROM d
"""
