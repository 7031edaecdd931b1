-- uses: json_lines
SELECT path, line_no, line, landed_at
FROM json_lines
WHERE NOT regexp_full_match(line, '[ \t\r]*')
  AND NOT coalesce(CASE WHEN json_valid(line) THEN json_type(line::JSON) = 'OBJECT' ELSE false END, false)
