-- uses: product_fields, product_rows
WITH tagged AS (
    SELECT r.*, f.modified_at FROM product_rows r LEFT JOIN landed_files f ON f.path = r.path
), firsts AS (
    SELECT product_id, min((modified_at, path)) AS first_file FROM tagged WHERE product_id IS NOT NULL GROUP BY 1
)
SELECT t.product_id, t.product_description, t.product_category
FROM tagged t LEFT JOIN firsts f ON f.product_id = t.product_id
WHERE t.product_id IS NULL OR (t.modified_at, t.path) = f.first_file
