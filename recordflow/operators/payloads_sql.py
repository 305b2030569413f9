"""Reference SQL (DuckDB dialect) for the payload queries that SQL can state."""

ARMOR_ENCODE_SQL = """
SELECT file_id,
  '-----BEGIN CERTIFICATE-----' || chr(10)
  || CASE WHEN length(b) > 0 THEN array_to_string(regexp_extract_all(b, '.{1,64}'), chr(10)) || chr(10) ELSE '' END
  || '-----END CERTIFICATE-----' || chr(10) AS armored
FROM (SELECT file_id, to_base64(content) AS b FROM landed_files WHERE suffix(path, '.csv'))
"""

LANDED_FILE_DEDUP_SQL = """
SELECT file_id, path, landed_at, length, n_copies FROM (
  SELECT *, row_number() OVER (PARTITION BY path, content ORDER BY landed_at, file_id) AS rn,
    count(*) OVER (PARTITION BY path, content) AS n_copies
  FROM landed_files) WHERE rn = 1
"""

