WITH columns AS (
    SELECT DISTINCT table_path, version, column_name, data_type FROM table_schemas
), versions AS (
    SELECT table_path, version, lag(version) OVER (PARTITION BY table_path ORDER BY version) AS previous
    FROM (SELECT DISTINCT table_path, version FROM columns)
), names AS (
    SELECT DISTINCT v.table_path, v.version, v.previous, c.column_name
    FROM versions v JOIN columns c ON c.table_path = v.table_path AND c.version IN (v.version, v.previous)
    WHERE v.previous IS NOT NULL
), compared AS (
    SELECT n.table_path, n.version, n.column_name, o.data_type AS old_type, c.data_type AS new_type
    FROM names n
    LEFT JOIN columns c ON (c.table_path, c.version, c.column_name) = (n.table_path, n.version, n.column_name)
    LEFT JOIN columns o ON (o.table_path, o.version, o.column_name) = (n.table_path, n.previous, n.column_name)
    WHERE c.data_type IS DISTINCT FROM o.data_type
)
SELECT c.table_path, c.version, column_name,
       CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'removed' ELSE 'retyped' END AS change,
       old_type, new_type, l.operation,
       NOT (coalesce(l.operation, '') = 'MERGE' AND old_type IS NOT NULL) AS allowed
FROM compared c
LEFT JOIN (SELECT DISTINCT table_path, version, operation FROM table_log) l ON l.table_path = c.table_path AND l.version = c.version
