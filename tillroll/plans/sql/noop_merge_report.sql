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
), history AS (
    SELECT table_path, version, min(operation) AS operation,
           coalesce(sum(num_records) FILTER (WHERE action = 'add'), 0) AS rows_added
    FROM (SELECT DISTINCT table_path, version, committed_at, operation, merge_key, source_rows, action, file_path, size_bytes, num_records FROM table_log) GROUP BY table_path, version
)
SELECT t.table_path,
       (SELECT count(*) FROM history h WHERE h.table_path = t.table_path AND h.operation = 'MERGE') AS merges,
       (SELECT count(*) FROM history h WHERE h.table_path = t.table_path AND h.operation = 'MERGE' AND h.rows_added = 0) AS noop_merges,
       (SELECT count(*) FROM live l WHERE l.table_path = t.table_path AND l.num_records = 0) AS live_empty_files,
       (SELECT count(*) FROM live l WHERE l.table_path = t.table_path) AS live_files
FROM (SELECT DISTINCT table_path FROM table_log) t
