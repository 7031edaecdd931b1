-- uses: json_lines, objects, items
SELECT l.path,
       TRY_CAST(regexp_extract(l.path, '(^|/)d=([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)', 2) AS DATE) AS dir_date,
       min(l.landed_at) AS landed_at,
       count(*) AS lines,
       count(*) FILTER (WHERE regexp_full_match(l.line, '[ \t\r]*')) AS blank_lines,
       count(*) FILTER (WHERE NOT regexp_full_match(l.line, '[ \t\r]*')
                          AND NOT coalesce(CASE WHEN json_valid(l.line) THEN json_type(l.line::JSON) = 'OBJECT' ELSE false END, false)) AS corrupt_lines,
       coalesce(any_value(i.n), 0) AS item_rows
FROM json_lines l
LEFT JOIN (SELECT path, count(*) AS n FROM items GROUP BY path) i ON i.path = l.path
GROUP BY l.path
