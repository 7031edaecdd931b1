SELECT customer_id, loyalty_score
FROM (
    SELECT r.customer_id, r.loyalty_score,
           row_number() OVER (PARTITION BY r.customer_id ORDER BY f.modified_at, r.path, r.line_no) AS rn
    FROM customer_rows r LEFT JOIN landed_files f ON f.path = r.path
    WHERE r.customer_id IS NOT NULL
)
WHERE rn = 1
