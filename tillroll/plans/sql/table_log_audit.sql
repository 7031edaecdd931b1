WITH lifetimes AS (
    SELECT table_path, file_path,
           min(version) FILTER (WHERE action = 'add') AS added_version,
           arg_min(num_records, version) FILTER (WHERE action = 'add') AS num_records,
           arg_min(size_bytes, version) FILTER (WHERE action = 'add') AS size_bytes,
           min(version) FILTER (WHERE action = 'remove') AS removed_version,
           arg_min(committed_at, version) FILTER (WHERE action = 'remove') AS removed_at
    FROM (SELECT DISTINCT table_path, version, committed_at, operation, merge_key, source_rows, action, file_path, size_bytes, num_records FROM table_log) GROUP BY table_path, file_path
), live AS (
    SELECT * FROM lifetimes WHERE added_version IS NOT NULL AND removed_version IS NULL
), versions AS (
    SELECT table_path, version, min(committed_at) AS committed_at FROM (SELECT DISTINCT table_path, version, committed_at, operation, merge_key, source_rows, action, file_path, size_bytes, num_records FROM table_log) GROUP BY 1, 2
), issues AS (
    SELECT table_path, 'repeated_row' AS issue, sum(n - 1) AS count
    FROM (SELECT table_path, count(*) AS n FROM table_log
          GROUP BY table_path, version, committed_at, operation, merge_key, source_rows, action, file_path, size_bytes, num_records)
    GROUP BY table_path
    UNION ALL
    SELECT table_path, 'version_gap', max(version) + 1 - count(*) FROM versions GROUP BY table_path
    UNION ALL
    SELECT table_path, 'time_backwards', count(*) FILTER (WHERE committed_at < prev)
    FROM (SELECT *, lag(committed_at) OVER (PARTITION BY table_path ORDER BY version) AS prev FROM versions) GROUP BY table_path
    UNION ALL
    SELECT table_path, 'missing_file', count(*) FROM live WHERE file_path NOT IN (SELECT file_path FROM table_files) GROUP BY table_path
    UNION ALL
    SELECT s.table_path, 'untracked_file', count(*) FROM table_files s
    WHERE NOT EXISTS (SELECT 1 FROM table_log l WHERE l.table_path = s.table_path AND l.file_path = s.file_path)
    GROUP BY s.table_path
)
SELECT table_path, issue, count FROM issues WHERE count > 0
