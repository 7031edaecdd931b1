WITH files AS (
    SELECT path, length, modified_at,
           TRY_CAST(regexp_extract(path, '^landing/sales/transactions/d=([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS dir_date,
           regexp_extract(path, '([^/]*)$', 1) AS name
    FROM landed_files
    WHERE regexp_matches(path, '^landing/sales/transactions/d=[0-9]{4}-[0-9]{2}-[0-9]{2}/')
), kept AS (
    SELECT * FROM files WHERE ends_with(name, '.json') AND NOT starts_with(name, '.') AND NOT starts_with(name, '_')
), line_counts AS (
    SELECT path, count(*) AS n FROM basket_lines GROUP BY path
)
SELECT k.dir_date, count(*) AS files, sum(k.length) AS bytes, coalesce(sum(l.n), 0) AS lines,
       min(k.modified_at) AS first_landed, max(k.modified_at) AS last_landed
FROM kept k LEFT JOIN line_counts l ON l.path = k.path
GROUP BY k.dir_date
