-- uses: json_lines, objects, items, product_fields, product_rows, product_lookup
SELECT l.category, count(*) AS item_rows, coalesce(sum(i.price), 0) AS revenue, count(DISTINCT i.product_id) AS products
FROM items i LEFT JOIN product_lookup l ON l.product_id = i.product_id
GROUP BY l.category
