-- uses: json_lines
SELECT line, count(*) AS occurrences, count(DISTINCT path) AS files, min(landed_at) AS first_landed
FROM json_lines
WHERE NOT regexp_full_match(line, '[ \t\r]*')
GROUP BY line
HAVING count(*) > 1
