SELECT path, line_no, line, landed_at
FROM basket_lines
WHERE path LIKE '%.json%'
