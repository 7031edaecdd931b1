SELECT path, line_no, customer_id,
       CASE WHEN regexp_full_match(loyalty_score, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*')
            THEN TRY_CAST(regexp_extract(loyalty_score, '^\s*([+-]?[0-9]+)', 1) AS INTEGER) END AS loyalty_score,
       home_store
FROM customer_text
