-- uses: json_lines, objects, items, product_fields, product_rows
SELECT product_id, count(*) AS item_rows, coalesce(sum(price), 0) AS revenue, min(date) AS first_date, max(date) AS last_date
FROM items
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_rows WHERE product_id IS NOT NULL)
GROUP BY product_id
