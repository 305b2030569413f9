"""Reference SQL (DuckDB dialect) for the final results of the streaming jobs."""

STREAM_INCREMENTAL_EXTRACT_SQL = """
SELECT CID, Status, CAmt, EID, HEID, UID, PID, created_on, updated_on, ingested_at,
       CAST(updated_on AS DATE) AS update_date
FROM claims
"""

STREAM_HOST_LATEST_STATE_SQL = """
SELECT * FROM host_snapshots
QUALIFY row_number() OVER (PARTITION BY host ORDER BY collected_at DESC) = 1
"""

STREAM_HOURLY_ERROR_COUNTS_SQL = """
SELECT host, date_trunc('hour', ts) AS window_start, count(*) AS n_errors
FROM host_logs WHERE kind = 'syslog' AND lower(level) = 'error'
GROUP BY host, date_trunc('hour', ts)
"""

STREAM_DISK_ALERTS_SQL = """
WITH r AS (
  SELECT host, collected_at, mount_point,
    arg_min(CASE WHEN regexp_matches(replace(disk_pct, '%', ''), '^[0-9]+$') THEN
      CASE WHEN CAST(replace(disk_pct, '%', '') AS INT) >= 95 THEN 'CRITICAL'
           WHEN CAST(replace(disk_pct, '%', '') AS INT) >= 85 THEN 'WARNING'
           ELSE 'OK/HEALTHY' END END, seq) AS status
  FROM filesystems
  WHERE lower(fs_type) NOT IN ('tmpfs', 'iso9660', 'devtmpfs', 'squashfs')
  GROUP BY host, collected_at, mount_point
), p AS (
  SELECT *, lag(status) OVER (PARTITION BY host, mount_point ORDER BY collected_at) AS previous_status FROM r
)
SELECT host, mount_point, collected_at, previous_status, status FROM p
WHERE status IN ('WARNING', 'CRITICAL')
  AND (CASE status WHEN 'CRITICAL' THEN 2 ELSE 1 END)
    > (CASE previous_status WHEN 'CRITICAL' THEN 2 WHEN 'WARNING' THEN 1 ELSE 0 END)
"""
