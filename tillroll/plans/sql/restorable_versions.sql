WITH versions AS (
    SELECT DISTINCT table_path, version FROM table_log
), needed AS (
    SELECT v.table_path, v.version, a.file_path
    FROM versions v JOIN table_log a ON a.table_path = v.table_path AND a.action = 'add' AND a.version <= v.version
    WHERE NOT EXISTS (FROM table_log r WHERE r.action = 'remove' AND r.table_path = v.table_path AND r.file_path = a.file_path AND r.version <= v.version)
    GROUP BY ALL
), counted AS (
    SELECT v.table_path, v.version, count(n.file_path) AS needed_files,
           count(n.file_path) FILTER (WHERE n.file_path NOT IN (SELECT file_path FROM table_files)) AS missing_files,
           min((SELECT min(committed_at) FROM table_log r WHERE r.action = 'remove' AND r.table_path = n.table_path AND r.file_path = n.file_path)) AS removed_at
    FROM versions v LEFT JOIN needed n ON n.table_path = v.table_path AND n.version = v.version
    GROUP BY v.table_path, v.version
)
SELECT table_path, version, needed_files, missing_files, missing_files = 0 AS restorable,
       CASE WHEN missing_files = 0 THEN removed_at + INTERVAL 168 HOURS END AS restorable_until
FROM counted
