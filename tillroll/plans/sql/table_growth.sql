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
), versions AS (SELECT DISTINCT table_path, version FROM table_log)
SELECT v.table_path, v.version, count(l.file_path) AS live_files, coalesce(sum(l.num_records), 0) AS live_rows,
       coalesce(sum(l.size_bytes), 0) AS live_bytes
FROM versions v
LEFT JOIN lifetimes l ON l.table_path = v.table_path AND l.added_version <= v.version
     AND (l.removed_version IS NULL OR l.removed_version > v.version)
GROUP BY v.table_path, v.version
