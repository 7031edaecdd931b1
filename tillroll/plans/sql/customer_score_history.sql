-- uses: customer_fields, customer_text, customer_rows, score_periods
SELECT customer_id, loyalty_score, valid_from, valid_to FROM score_periods
