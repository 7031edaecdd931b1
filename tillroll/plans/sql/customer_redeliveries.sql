-- uses: customer_fields, customer_text, customer_rows
WITH per_file AS (
    SELECT customer_id, path, arg_min(loyalty_score, line_no) AS score
    FROM (SELECT customer_id, path, line_no, loyalty_score FROM customer_rows WHERE customer_id IS NOT NULL)
    GROUP BY customer_id, path
), ordered AS (
    SELECT p.*, row_number() OVER (PARTITION BY customer_id ORDER BY f.modified_at, p.path) AS first_rank,
                row_number() OVER (PARTITION BY customer_id ORDER BY f.modified_at DESC, p.path DESC) AS last_rank,
                count(*) OVER (PARTITION BY customer_id) AS files
    FROM per_file p LEFT JOIN landed_files f ON f.path = p.path
)
SELECT customer_id, any_value(files) AS files,
       max(CASE WHEN first_rank = 1 THEN score END) AS first_score,
       max(CASE WHEN last_rank = 1 THEN score END) AS last_score,
       max(CASE WHEN first_rank = 1 THEN score END) IS DISTINCT FROM max(CASE WHEN last_rank = 1 THEN score END) AS changed
FROM ordered
WHERE files >= 2
GROUP BY customer_id
