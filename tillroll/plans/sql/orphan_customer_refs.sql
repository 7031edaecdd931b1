-- uses: json_lines, objects, items, customer_fields, customer_text, customer_rows
SELECT customer_id, count(DISTINCT date_of_purchase) AS baskets, count(*) AS item_rows, coalesce(sum(price), 0) AS revenue
FROM items
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customer_rows WHERE customer_id IS NOT NULL)
GROUP BY customer_id
