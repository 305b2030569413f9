"""Reference SQL (DuckDB dialect) for the customer data-quality checks."""

_TRIM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
_LONG = "(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END)"


def _long(c: str) -> str:
    t = _TRIM.format(c=c)
    return _LONG.format(t=t)


def _number(c: str) -> str:
    t = _TRIM.format(c=c)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST({t} AS DOUBLE) END)"


_DOB_OK = """(regexp_full_match(DOB, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
  AND TRY_CAST(split_part(DOB, '-', 1) AS INT) >= 1
  AND TRY_CAST(split_part(DOB, '-', 2) AS INT) BETWEEN 1 AND 12
  AND TRY_CAST(split_part(DOB, '-', 3) AS INT) >= 1
  AND TRY_CAST(split_part(DOB, '-', 3) AS INT) <= CASE WHEN TRY_CAST(split_part(DOB, '-', 2) AS INT) BETWEEN 1 AND 12
      THEN day(last_day(make_date(TRY_CAST(split_part(DOB, '-', 1) AS INT), TRY_CAST(split_part(DOB, '-', 2) AS INT), 1)))
      ELSE 0 END)"""

# (column, rule, failing condition) for each of the thirteen checks.
CHECKS = [
    ("UID", "not_integer", f"{_long('UID')} IS NULL"),
    ("UID", "not_16_digits", f"{_long('UID')} IS NULL OR length(CAST({_long('UID')} AS VARCHAR)) <> 16"),
    ("Name", "not_string", "Name IS NULL"),
    ("Name", "not_alphabetic", "Name IS NOT NULL AND NOT regexp_full_match(Name, '\\p{L}+')"),
    ("Email", "not_string", "Email IS NULL"),
    ("Email", "invalid_email", "Email IS NOT NULL AND NOT regexp_matches(Email, '^[^@]+@[^@]+\\.[^@]+')"),
    ("Password", "not_string", "Password IS NULL"),
    ("Password", "empty", "Password = ''"),
    ("HealthCondition", "not_integer", f"{_long('HealthCondition')} IS NULL"),
    ("HealthCondition", "out_of_range",
     f"{_number('HealthCondition')} IS NOT NULL AND ({_number('HealthCondition')} < 0 OR {_number('HealthCondition')} > 10)"),
    ("DOB", "not_string", "DOB IS NULL"),
    ("DOB", "invalid_date", f"DOB IS NOT NULL AND NOT coalesce({_DOB_OK}, false)"),
    ("PIDs", "not_array", "PIDs IS NULL OR length(PIDs) < 2 OR left(PIDs, 1) <> '[' OR right(PIDs, 1) <> ']'"),
]


def violations_sql(columns: set[str] | None = None, source: str = "customers") -> str:
    parts = [
        f"SELECT rec_id, UID, '{col}' AS \"column\", '{rule}' AS rule FROM {source} WHERE {cond}"
        for col, rule, cond in CHECKS
        if columns is None or col in columns
    ]
    return "\nUNION ALL\n".join(parts)


DQ_UID_SQL = violations_sql({"UID"})
DQ_NAME_SQL = violations_sql({"Name"})
DQ_EMAIL_SQL = violations_sql({"Email"})
DQ_PASSWORD_SQL = violations_sql({"Password"})
DQ_HEALTH_CONDITION_SQL = violations_sql({"HealthCondition"})
DQ_DOB_SQL = violations_sql({"DOB"})
DQ_PIDS_SQL = violations_sql({"PIDs"})
DQ_VIOLATIONS_SQL = violations_sql()
DQ_VERDICT_SQL = f"SELECT count(*)::BIGINT AS n_issues, count(*) = 0 AS is_good FROM ({DQ_VIOLATIONS_SQL})"

_WINDOW = "(SELECT * FROM customers WHERE updated_on BETWEEN TIMESTAMP '2024-02-24' AND TIMESTAMP '2024-03-03')"
CUSTOMER_QUALITY_REPORT_SQL = f"""
SELECT (SELECT count(*) FROM {_WINDOW})::BIGINT AS n_rows, count(*)::BIGINT AS n_issues, count(*) = 0 AS is_good
FROM ({violations_sql(source=_WINDOW)})
"""

CUSTOMER_LATEST_RECORDS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY UID ORDER BY updated_on DESC NULLS LAST, rec_id DESC) AS rn
  FROM customers WHERE UID IS NOT NULL) WHERE rn = 1
"""

CUSTOMER_POLICY_LINKS_SQL = """
WITH b AS (
  SELECT rec_id, UID, substring(PIDs, 2, length(PIDs) - 2) AS inner_text FROM customers
  WHERE length(PIDs) >= 2 AND left(PIDs, 1) = '[' AND right(PIDs, 1) = ']'),
items AS (
  SELECT rec_id, UID, generate_subscripts(string_split(inner_text, ','), 1) AS item_no,
    unnest(string_split(inner_text, ',')) AS item
  FROM b WHERE NOT regexp_full_match(inner_text, '[ \t]*')),
p AS (
  SELECT rec_id, UID, CAST(item_no AS INTEGER) AS item_no,
    CASE WHEN regexp_full_match(trim(item, ' ' || chr(9)), '[0-9]+') THEN TRY_CAST(trim(item, ' ' || chr(9)) AS BIGINT) END AS PID
  FROM items)
SELECT rec_id, UID, item_no, PID,
  (PID IS NOT NULL AND EXISTS (SELECT 1 FROM policies q WHERE q.PID = p.PID)) AS known
FROM p
"""
