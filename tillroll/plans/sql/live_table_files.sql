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
)
SELECT table_path, file_path, added_version, num_records, size_bytes,
       file_path IN (SELECT file_path FROM table_files) AS present
FROM live
