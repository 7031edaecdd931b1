-- uses: json_lines, objects, items, customer_fields, customer_text, customer_rows, customer_scores
SELECT i.customer_id, count(DISTINCT i.date_of_purchase) AS baskets, count(*) AS item_rows,
       coalesce(sum(i.price), 0) AS spend, min(i.date) AS first_date, max(i.date) AS last_date,
       any_value(s.loyalty_score) AS loyalty_score
FROM items i LEFT JOIN customer_scores s ON s.customer_id = i.customer_id
WHERE i.customer_id IS NOT NULL
GROUP BY i.customer_id
