-- uses: json_lines, objects, items
SELECT product_id, count(*) AS est_items FROM items
WHERE product_id IS NOT NULL
GROUP BY product_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM items)
