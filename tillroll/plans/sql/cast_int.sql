-- uses: customer_fields, customer_text, customer_rows
SELECT customer_id, loyalty_score, home_store FROM customer_rows
