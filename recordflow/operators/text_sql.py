"""Reference SQL (DuckDB dialect) stating the text and log jobs' results."""

# Lines of every non-empty document, numbered from 1 (a final LF adds no line).
_LINES = """
WITH s AS (
  SELECT doc_id, text, string_split(text, chr(10)) AS parts FROM documents WHERE text IS NOT NULL AND text <> ''
), t AS (
  SELECT doc_id, CASE WHEN suffix(text, chr(10)) THEN parts[1:len(parts) - 1] ELSE parts END AS parts FROM s
), lines AS (
  SELECT doc_id, CAST(generate_subscripts(parts, 1) AS INT) AS line_no, unnest(parts) AS line FROM t
)
"""

NUMBERED_LINES_SQL = _LINES + "SELECT doc_id, line_no, line FROM lines"

TEXT_SUBSTITUTE_SQL = _LINES + "SELECT doc_id, line_no, regexp_replace(line, '^(.*?eau.*?)eau', '\\1o') AS line FROM lines"

SUBSTITUTED_LINES_SQL = _LINES + """
SELECT doc_id, line_no, regexp_replace(line, '(?i)le', 'LE', 'g') AS line FROM lines
WHERE regexp_matches(line, '(?i)le')
"""

MATCHING_LINE_FIELDS_SQL = """
WITH d AS (SELECT DISTINCT host, collected_at, meminfo FROM host_snapshots WHERE meminfo <> ''),
s AS (SELECT host, collected_at, meminfo, string_split(meminfo, chr(10)) AS parts FROM d),
t AS (SELECT host, collected_at,
        CASE WHEN suffix(meminfo, chr(10)) THEN parts[1:len(parts) - 1] ELSE parts END AS parts FROM s),
l AS (SELECT host, collected_at, generate_subscripts(parts, 1) AS pos, unnest(parts) AS line FROM t),
m AS (SELECT host, collected_at, pos,
        regexp_replace(regexp_replace(line, '^[ \t]+', ''), '[ \t]+$', '') AS s FROM l WHERE contains(line, 'Swap')),
f AS (SELECT host, collected_at, pos,
        regexp_extract(s, '^([^ \t]*)', 1) AS f1,
        CASE WHEN regexp_matches(s, '^[^ \t]*[ \t]+') THEN regexp_extract(s, '^[^ \t]*[ \t]+([^ \t]*)', 1) END AS f2,
        CASE WHEN regexp_matches(s, '^[^ \t]*[ \t]+[^ \t]*[ \t]+') THEN regexp_extract(s, '^[^ \t]*[ \t]+[^ \t]*[ \t]+(.*)$', 1) END AS rest
      FROM m)
SELECT host, collected_at, CAST(row_number() OVER (PARTITION BY host, collected_at ORDER BY pos) AS INT) AS match_no,
       f1, f2, rest FROM f
"""

LOG_FILTER_FORMAT_SQL = """
SELECT host, ts,
  strftime(ts, '%Y-%m-%d %H:%M:%S') || ' ' || host || ' ' || program
  || CASE WHEN pid IS NULL THEN '' ELSE '[' || pid || ']' END
  || ': ' || coalesce(level, '-') || ' ' || message AS line
FROM host_logs WHERE kind = 'syslog' AND level = 'ERROR'
"""
