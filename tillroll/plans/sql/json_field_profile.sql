-- uses: json_lines, objects
SELECT k.dir_date, k.field, count(*) AS lines, count(*) / any_value(t.total) AS share
FROM (SELECT dir_date, unnest(json_keys(obj)) AS field FROM objects) k
JOIN (SELECT dir_date, count(*)::DOUBLE AS total FROM objects GROUP BY dir_date) t ON t.dir_date IS NOT DISTINCT FROM k.dir_date
GROUP BY k.dir_date, k.field
