-- uses: json_lines
WITH files AS (
    SELECT path, min(landed_at) AS landed_at, count(*) AS lines,
           string_agg(line_no::VARCHAR || chr(1) || line, chr(2) ORDER BY line_no) AS content
    FROM json_lines GROUP BY path
), ranked AS (
    SELECT *, first_value(path) OVER (PARTITION BY content ORDER BY landed_at, path) AS original_path
    FROM files
)
SELECT path, original_path, landed_at, lines FROM ranked WHERE path <> original_path
