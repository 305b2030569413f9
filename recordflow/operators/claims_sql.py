"""Reference SQL (DuckDB dialect) stating what the claims queries return.

Each constant is a plain, row-by-row statement of a result over views named
after the tables.  Tests run them in DuckDB and compare with the Spark jobs.
"""

# Current version per claim: greatest updated_on, ingested_at, then the row itself, NULL lowest.
_CURRENT = """
current_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY CID ORDER BY updated_on DESC NULLS LAST, ingested_at DESC NULLS LAST,
        Status DESC NULLS LAST, CAmt DESC NULLS LAST, EID DESC NULLS LAST, HEID DESC NULLS LAST,
        UID DESC NULLS LAST, PID DESC NULLS LAST, created_on DESC NULLS LAST) AS rn
    FROM claims) WHERE rn = 1)
"""

CLAIM_STATUS_COUNTS_SQL = """
SELECT p.PID,
  count(*) FILTER (WHERE c.Status = 'Under Review')::BIGINT AS OpenClaims,
  count(*) FILTER (WHERE c.Status = 'Approved')::BIGINT AS ApprovedClaims,
  count(*) FILTER (WHERE c.Status = 'Declined')::BIGINT AS DeclinedClaims
FROM policies p JOIN claims c ON p.PID = c.PID
GROUP BY p.PID
"""

CHANGED_ROWS_SQL = """
SELECT * FROM claims
WHERE updated_on BETWEEN TIMESTAMP '2024-02-24 00:00:00' AND TIMESTAMP '2024-03-03 00:00:00'
"""

POLICY_CLAIMS_JOIN_SQL = """
SELECT p.PID, c.CID, c.Status, c.CAmt, c.updated_on AS claim_updated_on, c.UID AS claim_UID,
  p.plan, p.UID AS holder_UID, p.updated_on AS policy_updated_on
FROM policies p JOIN claims c ON p.PID = c.PID
"""

WAREHOUSE_SNAPSHOT_SQL = "WITH " + _CURRENT + "SELECT * FROM current_rows"

CURRENT_CLAIM_STATUS_COUNTS_SQL = "WITH " + _CURRENT + """
SELECT PID,
  count(*) FILTER (WHERE Status = 'Under Review')::BIGINT AS OpenClaims,
  count(*) FILTER (WHERE Status = 'Approved')::BIGINT AS ApprovedClaims,
  count(*) FILTER (WHERE Status = 'Declined')::BIGINT AS DeclinedClaims
FROM current_rows WHERE PID IN (SELECT PID FROM policies WHERE PID IS NOT NULL)
GROUP BY PID
"""

HOSPITAL_CLAIM_TOTALS_SQL = "WITH " + _CURRENT + """
SELECT HEID, count(*)::BIGINT AS n_claims,
  count(*) FILTER (WHERE Status = 'Approved')::BIGINT AS n_approved,
  coalesce(sum(CAmt) FILTER (WHERE Status = 'Approved'), 0.0)::DOUBLE AS approved_amount
FROM current_rows GROUP BY HEID
"""

ADMIN_WORKLOAD_SQL = "WITH " + _CURRENT + """
SELECT a.EID, a.Name, a.role,
  count(c.CID) FILTER (WHERE c.Status = 'Under Review')::BIGINT AS n_open,
  count(c.CID) FILTER (WHERE c.Status = 'Approved')::BIGINT AS n_approved,
  count(c.CID) FILTER (WHERE c.Status = 'Declined')::BIGINT AS n_declined
FROM admins a LEFT JOIN current_rows c ON a.EID = c.EID
GROUP BY a.EID, a.Name, a.role
"""

WEEKLY_CLAIM_ACTIVITY_SQL = """
SELECT CAST(date_trunc('week', updated_on) AS DATE) AS week_start, Status,
  count(*)::BIGINT AS n_changes, sum(CAmt)::DOUBLE AS amount
FROM claims WHERE updated_on IS NOT NULL
GROUP BY 1, 2
"""

CLAIM_DECISION_TIMES_SQL = """
SELECT CID, Status AS decision, updated_on AS decided_on,
  (epoch_us(updated_on) - epoch_us(created_on)) / 3600000000.0 AS hours_to_decision
FROM (
  SELECT *, row_number() OVER (PARTITION BY CID ORDER BY updated_on, Status, created_on) AS rn
  FROM claims WHERE updated_on IS NOT NULL AND Status IN ('Approved', 'Declined'))
WHERE rn = 1
"""

LATE_CLAIM_CHANGES_SQL = """
WITH r AS (SELECT DISTINCT * FROM claims WHERE updated_on IS NOT NULL)
SELECT a.CID, a.updated_on, a.ingested_at, max(b.updated_on) AS newer_updated_on
FROM r a JOIN r b ON a.CID = b.CID AND b.ingested_at < a.ingested_at
GROUP BY a.CID, a.updated_on, a.ingested_at
HAVING max(b.updated_on) > a.updated_on
"""

CLAIM_STATUS_HISTORY_SQL = """
WITH v AS (
  SELECT CID, Status, CAmt, EID, HEID, UID, PID, created_on, updated_on, max(ingested_at) AS arrival
  FROM claims WHERE updated_on IS NOT NULL
  GROUP BY CID, Status, CAmt, EID, HEID, UID, PID, created_on, updated_on),
k AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY CID, updated_on ORDER BY arrival DESC NULLS LAST,
      Status DESC NULLS LAST, CAmt DESC NULLS LAST, EID DESC NULLS LAST, HEID DESC NULLS LAST,
      UID DESC NULLS LAST, PID DESC NULLS LAST, created_on DESC NULLS LAST) AS rn FROM v)
  WHERE rn = 1)
SELECT CID, CAST(row_number() OVER w AS INTEGER) AS version, Status, CAmt, EID, HEID, UID, PID, created_on,
  updated_on AS valid_from, lead(updated_on) OVER w AS valid_to, (lead(updated_on) OVER w) IS NULL AS is_current
FROM k WINDOW w AS (PARTITION BY CID ORDER BY updated_on)
"""

CLAIMS_FEED_QUARANTINE_SQL = """
WITH s AS (
  SELECT c.*,
    CASE lower(trim(c.Status, ' ' || chr(9) || chr(10) || chr(13)))
      WHEN 'under review' THEN 'Under Review' WHEN 'approved' THEN 'Approved'
      WHEN 'declined' THEN 'Declined' END AS status_clean,
    (c.PID IS NOT NULL AND EXISTS (SELECT 1 FROM policies p WHERE p.PID = c.PID)) AS known
  FROM claims c),
r AS (
  SELECT * EXCLUDE (known),
    list_filter([
      CASE WHEN status_clean IS NULL THEN 'bad_status' END,
      CASE WHEN CAmt IS NULL OR CAmt < 0 THEN 'bad_amount' END,
      CASE WHEN NOT known THEN 'no_policy' END,
      CASE WHEN updated_on IS NULL THEN 'no_update_time' END], lambda x: x IS NOT NULL) AS reasons
  FROM s)
SELECT *, len(reasons) = 0 AS is_valid FROM r
"""

CLAIMS_POLICY_KEY_CHECK_SQL = """
SELECT PID, count(*)::BIGINT AS n_rows FROM claims c
WHERE PID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM policies p WHERE p.PID = c.PID)
GROUP BY PID
"""

CLAIM_CUSTOMER_KEY_CHECK_SQL = """
WITH t AS (SELECT regexp_replace(UID, '^\\s+|\\s+$', '', 'g') AS u FROM customers WHERE UID IS NOT NULL),
known AS (SELECT DISTINCT TRY_CAST(u AS BIGINT) AS UID FROM t WHERE regexp_full_match(u, '[0-9]+'))
SELECT UID, count(*)::BIGINT AS n_rows, count(DISTINCT CID)::BIGINT AS n_claims FROM claims c
WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.UID = c.UID)
GROUP BY UID
"""

DISTINCT_CLAIMANTS_PER_POLICY_SQL = """
SELECT PID, count(DISTINCT UID)::BIGINT AS n_claimants FROM claims WHERE PID IS NOT NULL GROUP BY PID
"""

QUARANTINE_REASON_COUNTS_SQL = f"""
SELECT reason, count(*)::BIGINT AS n_rows FROM (
  SELECT unnest(CASE WHEN len(reasons) = 0 THEN ['valid'] ELSE reasons END) AS reason
  FROM ({CLAIMS_FEED_QUARANTINE_SQL}))
GROUP BY reason
"""

POLICY_PLAN_PREMIUMS_SQL = """
WITH latest AS (
  SELECT * FROM policies
  QUALIFY row_number() OVER (PARTITION BY PID ORDER BY updated_on DESC NULLS LAST, UID DESC NULLS LAST,
    plan DESC NULLS LAST, premium DESC NULLS LAST, coverage DESC NULLS LAST, start_date DESC NULLS LAST,
    end_date DESC NULLS LAST) = 1)
SELECT lower(trim(plan, ' ')) AS plan, count(*)::BIGINT AS n_policies, sum(premium) AS total_premium,
  avg(premium) AS avg_premium, sum(coverage) AS total_coverage,
  count(*) FILTER (WHERE coverage IS NULL)::BIGINT AS n_without_coverage
FROM latest GROUP BY lower(trim(plan, ' '))
"""

HOSPITAL_WEEKLY_APPROVALS_SQL = """
WITH first AS (
  SELECT * FROM claims WHERE updated_on IS NOT NULL AND Status IN ('Approved', 'Declined')
  QUALIFY row_number() OVER (PARTITION BY CID ORDER BY updated_on, Status, created_on, CAmt NULLS FIRST,
    EID NULLS FIRST, HEID NULLS FIRST, UID NULLS FIRST, PID NULLS FIRST, ingested_at) = 1)
SELECT HEID, CAST(date_trunc('week', updated_on) AS DATE) AS week_start, count(*)::BIGINT AS n_approved,
  sum(CAmt) AS approved_amount
FROM first WHERE Status = 'Approved'
GROUP BY HEID, CAST(date_trunc('week', updated_on) AS DATE)
"""

PLAN_LOSS_RATIO_SQL = """
WITH latest AS (
  SELECT PID, lower(trim(plan, ' ')) AS plan, premium FROM policies
  QUALIFY row_number() OVER (PARTITION BY PID ORDER BY updated_on DESC NULLS LAST, UID DESC NULLS LAST,
    plan DESC NULLS LAST, premium DESC NULLS LAST, coverage DESC NULLS LAST, start_date DESC NULLS LAST,
    end_date DESC NULLS LAST) = 1),
cur AS (
  SELECT * FROM claims
  QUALIFY row_number() OVER (PARTITION BY CID ORDER BY updated_on DESC NULLS LAST, ingested_at DESC NULLS LAST,
    Status DESC NULLS LAST, CAmt DESC NULLS LAST, EID DESC NULLS LAST, HEID DESC NULLS LAST, UID DESC NULLS LAST,
    PID DESC NULLS LAST, created_on DESC NULLS LAST) = 1),
approved AS (SELECT PID, sum(CAmt) AS a FROM cur WHERE Status = 'Approved' AND PID IS NOT NULL GROUP BY PID),
per_plan AS (
  SELECT l.plan, count(*)::BIGINT AS n_policies, sum(l.premium) AS total_premium,
    coalesce(sum(a.a), 0.0) AS approved_amount
  FROM latest l LEFT JOIN approved a ON l.PID = a.PID GROUP BY l.plan)
SELECT *, CASE WHEN total_premium <> 0 THEN approved_amount / total_premium END AS loss_ratio FROM per_plan
"""

REOPENED_CLAIMS_SQL = f"""
WITH h AS ({CLAIM_STATUS_HISTORY_SQL}),
d AS (
  SELECT CID, max(version) AS version FROM h WHERE Status IN ('Approved', 'Declined') GROUP BY CID)
SELECT now.CID, now.PID, old.Status AS left_decision, old.valid_from AS decided_on,
  (SELECT min(r.valid_from) FROM h r WHERE r.CID = now.CID AND r.version > d.version AND r.Status = 'Under Review') AS reopened_on
FROM h now JOIN d ON d.CID = now.CID JOIN h old ON old.CID = d.CID AND old.version = d.version
WHERE now.is_current AND now.Status = 'Under Review'
"""

WEEKLY_CLAIM_BACKLOG_SQL = f"""
WITH h AS ({CLAIM_STATUS_HISTORY_SQL}),
w AS (SELECT DISTINCT CAST(date_trunc('week', valid_from) AS DATE) AS week_start FROM h)
SELECT week_start,
  count(*) FILTER (WHERE Status = 'Under Review')::BIGINT AS open_claims,
  count(*) FILTER (WHERE Status = 'Approved')::BIGINT AS approved_claims,
  count(*) FILTER (WHERE Status = 'Declined')::BIGINT AS declined_claims,
  coalesce(sum(CAmt) FILTER (WHERE Status = 'Under Review'), 0.0) AS open_amount
FROM w JOIN h ON h.valid_from < week_start + INTERVAL 7 DAY
  AND (h.valid_to IS NULL OR h.valid_to >= week_start + INTERVAL 7 DAY)
GROUP BY week_start
"""

CLAIMS_OUTSIDE_COVER_SQL = "WITH " + _CURRENT + """,
p AS (
  SELECT * FROM policies
  QUALIFY row_number() OVER (PARTITION BY PID ORDER BY updated_on DESC NULLS LAST, start_date DESC NULLS LAST,
    end_date DESC NULLS LAST, coverage DESC NULLS LAST) = 1),
r AS (
  SELECT CID, c.PID, Status, CAmt, created_on, start_date, end_date, coverage, list_filter([
    CASE WHEN created_on::DATE < start_date THEN 'before_start' END,
    CASE WHEN created_on::DATE > end_date THEN 'after_end' END,
    CASE WHEN CAmt > coverage THEN 'over_coverage' END], lambda x: x IS NOT NULL) AS reasons
  FROM current_rows c JOIN p ON c.PID = p.PID)
SELECT * FROM r WHERE len(reasons) > 0
"""

DUPLICATE_CLAIM_SUSPECTS_SQL = "WITH " + _CURRENT + """,
c AS (SELECT *, CAST(CAmt AS DECIMAL(18,2)) AS amount FROM current_rows)
SELECT a.CID AS first_CID, b.CID AS second_CID, a.UID, a.HEID, a.CAmt AS first_amount, b.CAmt AS second_amount,
  a.PID = b.PID AS same_policy
FROM c a JOIN c b ON a.UID = b.UID AND a.HEID = b.HEID
  AND (a.created_on < b.created_on OR (a.created_on = b.created_on AND a.CID < b.CID))
WHERE b.created_on <= a.created_on + INTERVAL 7 DAY AND a.amount > 0 AND b.amount > 0
  AND greatest(a.amount, b.amount) * 100 <= least(a.amount, b.amount) * 105
"""

_LATEST_POLICIES = """
latest_policies AS (
  SELECT * FROM policies
  QUALIFY row_number() OVER (PARTITION BY PID ORDER BY updated_on DESC NULLS LAST, start_date DESC NULLS LAST,
    end_date DESC NULLS LAST, coverage DESC NULLS LAST, premium DESC NULLS LAST, UID DESC NULLS LAST) = 1)
"""

COVERAGE_EXHAUSTION_SQL = "WITH " + _CURRENT + "," + _LATEST_POLICIES + """,
r AS (
  SELECT c.PID, p.coverage, c.CID, c.created_on,
    sum(CAST(CAmt AS DECIMAL(18,2))) OVER w AS so_far, row_number() OVER w AS place,
    count(*) OVER (PARTITION BY c.PID) AS n, sum(CAST(CAmt AS DECIMAL(18,2))) OVER (PARTITION BY c.PID) AS total
  FROM current_rows c JOIN latest_policies p ON c.PID = p.PID
  WHERE Status = 'Approved' AND CAmt IS NOT NULL
  WINDOW w AS (PARTITION BY c.PID ORDER BY c.created_on, c.CID ROWS UNBOUNDED PRECEDING))
SELECT PID, coverage, CID, created_on, (n - place)::BIGINT AS n_beyond, total::DOUBLE AS approved_amount
FROM r WHERE so_far > CAST(coverage AS DECIMAL(18,2))
QUALIFY row_number() OVER (PARTITION BY PID ORDER BY place) = 1
"""

CUSTOMER_OVERVIEW_SQL = "WITH " + _CURRENT + "," + _LATEST_POLICIES + """,
t AS (SELECT regexp_replace(UID, '^\\s+|\\s+$', '', 'g') AS u FROM customers WHERE UID IS NOT NULL),
known AS (SELECT DISTINCT TRY_CAST(u AS BIGINT) AS UID FROM t WHERE regexp_full_match(u, '[0-9]+') AND TRY_CAST(u AS BIGINT) IS NOT NULL),
held AS (SELECT UID, count(*) AS n, sum(premium) AS premium FROM latest_policies GROUP BY UID),
made AS (
  SELECT UID, count(*) AS n, count(*) FILTER (WHERE Status = 'Under Review') AS n_open,
    count(*) FILTER (WHERE Status = 'Approved') AS n_approved, sum(CAmt) FILTER (WHERE Status = 'Approved') AS amount,
    max(created_on) AS last_on
  FROM current_rows GROUP BY UID),
everyone AS (SELECT UID FROM known UNION SELECT UID FROM held UNION SELECT UID FROM made)
SELECT e.UID, k.UID IS NOT NULL AS has_record, coalesce(h.n, 0)::BIGINT AS n_policies, coalesce(h.premium, 0.0) AS premium,
  coalesce(m.n, 0)::BIGINT AS n_claims, coalesce(m.n_open, 0)::BIGINT AS open_claims,
  coalesce(m.n_approved, 0)::BIGINT AS approved_claims, coalesce(m.amount, 0.0) AS approved_amount, m.last_on AS last_claim_on
FROM everyone e LEFT JOIN known k ON k.UID = e.UID LEFT JOIN held h ON h.UID = e.UID LEFT JOIN made m ON m.UID = e.UID
WHERE e.UID IS NOT NULL
"""

CLAIMS_RESERVE_ESTIMATE_SQL = f"""
WITH h AS ({CLAIM_STATUS_HISTORY_SQL}),
l AS (SELECT date_trunc('month', max(valid_from))::DATE AS last_month FROM h),
origins AS (
  SELECT CID, date_trunc('month', created_on)::DATE AS m FROM h, l
  WHERE is_current AND date_trunc('month', created_on) <= last_month),
cells AS (  -- every month of origin with every age it has reached
  SELECT m, k FROM (SELECT DISTINCT m FROM origins), l, range(0, 2000) AS ages(k) WHERE m + to_months(k::INTEGER) <= last_month),
a AS (
  SELECT cells.m, cells.k, coalesce(sum(h.CAmt) FILTER (WHERE h.Status = 'Approved'), 0.0) AS amount
  FROM cells JOIN origins o ON o.m = cells.m
  LEFT JOIN h ON h.CID = o.CID AND h.valid_from < cells.m + to_months((cells.k + 1)::INTEGER)
    AND (h.valid_to IS NULL OR h.valid_to >= cells.m + to_months((cells.k + 1)::INTEGER))
  GROUP BY cells.m, cells.k),
g AS (
  SELECT x.k, CASE WHEN sum(x.amount) > 0 THEN sum(y.amount) / sum(x.amount) ELSE 1.0 END AS growth
  FROM a x JOIN a y ON y.m = x.m AND y.k = x.k + 1 GROUP BY x.k),
now AS (SELECT m, max(k) AS k, arg_max(amount, k) AS amount FROM a GROUP BY m),
e AS (SELECT m, amount, amount * coalesce((SELECT product(growth) FROM g WHERE g.k >= now.k), 1.0) AS expected FROM now)
SELECT m AS origin_month, (SELECT count(*) FROM origins o WHERE o.m = e.m)::BIGINT AS n_claims, amount AS approved_amount,
  expected AS expected_amount, round(expected - amount, 2) AS reserve
FROM e
"""
