-- uses: json_lines, objects, items, customer_fields, customer_text, customer_rows, customer_scores, product_fields, product_rows, product_lookup
SELECT i.customer_id, i.date_of_purchase, i.price, i.product_id, i.date,
       s.loyalty_score, l.product_description, l.category
FROM items i
LEFT JOIN customer_scores s ON s.customer_id = i.customer_id
LEFT JOIN product_lookup l ON l.product_id = i.product_id
