-- uses: json_lines, objects, items, customer_fields, customer_text, customer_rows
SELECT t.customer_id, t.date_of_purchase, t.price, t.product_id, t.date, c.loyalty_score
FROM items t
LEFT JOIN (SELECT customer_id, min(loyalty_score) AS loyalty_score FROM customer_rows GROUP BY customer_id) c
  ON c.customer_id = t.customer_id
