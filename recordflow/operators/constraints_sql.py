"""Reference SQL (DuckDB dialect) stating the key-constraint jobs' results."""

INSERT_WITH_SERIAL_SQL = """
SELECT id, username, created_at FROM users
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM users) + row_number() OVER (ORDER BY EID) AS id,
       Name AS username, updated_on AS created_at
FROM admins
"""

PRIMARY_KEY_CHECK_SQL = """
SELECT PID, CASE WHEN PID IS NULL THEN 'null' ELSE 'duplicate' END AS problem, count(*) AS n_rows
FROM policies GROUP BY PID
HAVING PID IS NULL OR count(*) > 1
"""

COMMENT_KEY_CHECK_SQL = """
SELECT id, 'user_id' AS fk_column, user_id AS value FROM comments c
WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.id = c.user_id)
UNION ALL
SELECT id, 'photo_id', photo_id FROM comments c
WHERE photo_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM photos p WHERE p.id = c.photo_id)
"""

VARCHAR_LENGTH_CHECK_SQL = """
SELECT table_name, id, "column", length FROM (
  SELECT 'users' AS table_name, id, 'username' AS "column", length(rtrim(username, ' '))::INT AS length, 50 AS lim FROM users
  UNION ALL SELECT 'photos', id, 'url', length(rtrim(url, ' '))::INT, 200 FROM photos
  UNION ALL SELECT 'comments', id, 'contents', length(rtrim(contents, ' '))::INT, 240 FROM comments
) WHERE length > lim
"""

CASCADE_DELETE_SQL = """
SELECT table_name, n_before, n_removed, n_before - n_removed AS n_after FROM (
WITH gu AS (SELECT id FROM users WHERE created_at < TIMESTAMP '2023-06-01 00:00:00'),
gp AS (SELECT id FROM photos WHERE user_id IN (SELECT id FROM gu)),
gc AS (SELECT id FROM comments WHERE user_id IN (SELECT id FROM gu) OR photo_id IN (SELECT id FROM gp))
SELECT 'users' AS table_name, (SELECT count(*) FROM users) AS n_before,
       (SELECT count(*) FROM users WHERE created_at < TIMESTAMP '2023-06-01 00:00:00') AS n_removed
UNION ALL SELECT 'photos', (SELECT count(*) FROM photos),
       (SELECT count(*) FROM photos WHERE user_id IN (SELECT id FROM gu))
UNION ALL SELECT 'comments', (SELECT count(*) FROM comments),
       (SELECT count(*) FROM comments WHERE user_id IN (SELECT id FROM gu) OR photo_id IN (SELECT id FROM gp))
)
"""

USER_ACTIVITY_SUMMARY_SQL = """
SELECT u.id, u.username,
  (SELECT count(*) FROM photos p WHERE p.user_id = u.id) AS n_photos,
  (SELECT count(*) FROM comments c WHERE c.user_id = u.id) AS n_comments_written,
  (SELECT count(*) FROM comments c JOIN photos p ON c.photo_id = p.id WHERE p.user_id = u.id) AS n_comments_received
FROM users u
"""

TABLE_SELECT_SQL = "SELECT id, user_id, photo_id, contents FROM comments"
