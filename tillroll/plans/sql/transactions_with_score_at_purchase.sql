-- uses: json_lines, objects, items, customer_fields, customer_text, customer_rows, score_periods
SELECT i.customer_id, i.date_of_purchase, i.price, i.product_id, i.date, p.loyalty_score AS score_at_purchase
FROM items i
LEFT JOIN score_periods p
  ON p.customer_id = i.customer_id
 AND p.valid_from < (i.date + 1)::TIMESTAMP AT TIME ZONE 'UTC'
 AND (p.valid_to IS NULL OR p.valid_to >= (i.date + 1)::TIMESTAMP AT TIME ZONE 'UTC')
