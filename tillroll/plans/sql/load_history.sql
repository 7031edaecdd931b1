SELECT table_path, version, min(committed_at) AS committed_at, min(operation) AS operation, min(merge_key) AS merge_key,
       min(source_rows) AS source_rows,
       count(DISTINCT file_path) FILTER (WHERE action = 'add') AS files_added,
       count(DISTINCT file_path) FILTER (WHERE action = 'remove') AS files_removed,
       coalesce(sum(num_records) FILTER (WHERE action = 'add'), 0) AS rows_added,
       coalesce(sum(size_bytes) FILTER (WHERE action = 'add'), 0) AS bytes_added
FROM (SELECT DISTINCT table_path, version, committed_at, operation, merge_key, source_rows, action, file_path, size_bytes, num_records FROM table_log)
GROUP BY table_path, version
ORDER BY table_path, version DESC
