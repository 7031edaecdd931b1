-- uses: customer_fields, customer_text, customer_rows
WITH tagged AS (
    SELECT r.*, f.modified_at FROM customer_rows r LEFT JOIN landed_files f ON f.path = r.path
), firsts AS (
    SELECT customer_id, min((modified_at, path)) AS first_file FROM tagged WHERE customer_id IS NOT NULL GROUP BY 1
)
SELECT t.customer_id, t.loyalty_score, t.home_store
FROM tagged t LEFT JOIN firsts f ON f.customer_id = t.customer_id
WHERE t.customer_id IS NULL OR (t.modified_at, t.path) = f.first_file
