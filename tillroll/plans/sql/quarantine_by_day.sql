-- uses: json_lines
WITH files AS (
    SELECT TRY_CAST(regexp_extract(path, '(^|/)d=([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)', 2) AS DATE) AS dir_date, path,
           count(*) FILTER (WHERE NOT regexp_full_match(line, '[ \t\r]*')) AS lines,
           count(*) FILTER (WHERE NOT regexp_full_match(line, '[ \t\r]*')
                              AND NOT coalesce(CASE WHEN json_valid(line) THEN json_type(line::JSON) = 'OBJECT' ELSE false END, false)) AS corrupt_lines
    FROM json_lines
    GROUP BY path
)
SELECT dir_date, path, lines, corrupt_lines, corrupt_lines / NULLIF(sum(lines) OVER (PARTITION BY dir_date), 0) AS day_share
FROM files
