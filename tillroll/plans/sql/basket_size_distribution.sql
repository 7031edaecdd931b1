-- uses: json_lines, objects, items, baskets
SELECT items, count(*) AS baskets FROM baskets GROUP BY items
