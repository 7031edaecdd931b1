SELECT path, line_no, line, landed_at, line::JSON AS obj,
       TRY_CAST(regexp_extract(path, '(^|/)d=([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)', 2) AS DATE) AS dir_date
FROM json_lines
WHERE CASE WHEN json_valid(line) THEN json_type(line::JSON) = 'OBJECT' ELSE false END
