SELECT customer_id, loyalty_score, valid_from, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to
FROM (
    SELECT *, lag(loyalty_score) OVER w AS previous, row_number() OVER w AS n
    FROM (
        SELECT r.customer_id, r.loyalty_score, f.modified_at AS valid_from
        FROM customer_rows r JOIN landed_files f ON f.path = r.path
        WHERE r.customer_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY r.customer_id, f.modified_at ORDER BY r.path DESC, r.line_no) = 1
    )
    WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)
)
WHERE n = 1 OR loyalty_score IS DISTINCT FROM previous
