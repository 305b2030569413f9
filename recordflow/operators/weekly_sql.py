"""Reference SQL (DuckDB dialect) for the weekly extract's counts and for what it misses."""

from recordflow.operators.claims_sql import WAREHOUSE_SNAPSHOT_SQL

INCREMENTAL_EXTRACT_SQL = """
WITH w AS (SELECT TIMESTAMP '2024-02-24 00:00:00' AS lo, TIMESTAMP '2024-03-03 00:00:00' AS hi)
SELECT 'Customers' AS table_name, 'updated_Customers 2024-02-24 to 2024-03-02' AS file_name, count(*) AS n_rows
  FROM customers, w WHERE updated_on BETWEEN lo AND hi
UNION ALL SELECT 'Admins', 'updated_Admins 2024-02-24 to 2024-03-02', count(*) FROM admins, w WHERE updated_on BETWEEN lo AND hi
UNION ALL SELECT 'Policies', 'updated_Policies 2024-02-24 to 2024-03-02', count(*) FROM policies, w WHERE updated_on BETWEEN lo AND hi
UNION ALL SELECT 'Claims', 'updated_Claims 2024-02-24 to 2024-03-02', count(*) FROM claims, w WHERE updated_on BETWEEN lo AND hi
"""

CLAIMS_EXTRACT_CSV_SCAN_SQL = """
SELECT * FROM claims
WHERE updated_on BETWEEN TIMESTAMP '2024-02-24 00:00:00' AND TIMESTAMP '2024-03-03 00:00:00'
"""

# Each change against every run of two years on either side, as a plain statement of "no run exports it".
MISSED_CLAIM_CHANGES_SQL = f"""
WITH changes AS (
  SELECT CID, Status, CAmt, EID, HEID, UID, PID, created_on, updated_on, min(ingested_at) AS arrived_at
  FROM claims GROUP BY ALL),
runs AS (SELECT (DATE '2024-03-02' + 7 * i::INTEGER)::DATE AS as_of FROM range(-110, 110) AS r(i)),
covered AS (
  SELECT c.*, max(r.as_of) AS last_run, coalesce(bool_or(c.arrived_at <= r.as_of + INTERVAL 1 DAY), false) AS exported
  FROM changes c LEFT JOIN runs r ON c.updated_on BETWEEN r.as_of - INTERVAL 7 DAY AND r.as_of + INTERVAL 1 DAY
  GROUP BY ALL),
now AS ({WAREHOUSE_SNAPSHOT_SQL})
SELECT v.* EXCLUDE (exported), EXISTS (
  SELECT 1 FROM now n WHERE n.CID = v.CID AND n.Status IS NOT DISTINCT FROM v.Status AND n.CAmt IS NOT DISTINCT FROM v.CAmt
    AND n.EID IS NOT DISTINCT FROM v.EID AND n.HEID IS NOT DISTINCT FROM v.HEID AND n.UID IS NOT DISTINCT FROM v.UID
    AND n.PID IS NOT DISTINCT FROM v.PID AND n.created_on IS NOT DISTINCT FROM v.created_on
    AND n.updated_on IS NOT DISTINCT FROM v.updated_on) AS is_current
FROM covered v WHERE NOT exported
"""
