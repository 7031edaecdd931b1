-- uses: json_lines, objects, items, product_fields, product_rows, product_lookup
SELECT i.customer_id, i.date_of_purchase, min(i.date) AS date, count(*) AS items,
       coalesce(sum(i.price), 0) AS value, count(DISTINCT l.category) AS categories
FROM items i LEFT JOIN product_lookup l ON l.product_id = i.product_id
WHERE i.customer_id IS NOT NULL AND i.date_of_purchase IS NOT NULL
GROUP BY i.customer_id, i.date_of_purchase
