SELECT path, line_no, line,
       list_transform(
           regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: NULLIF(CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                            THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END, '')
       ) AS fields
FROM customer_lines
