SELECT product_id, product_description, NULLIF(lower(trim(product_category)), '') AS category
FROM (
    SELECT r.product_id, r.product_description, r.product_category,
           row_number() OVER (PARTITION BY r.product_id ORDER BY f.modified_at, r.path, r.line_no) AS rn
    FROM product_rows r LEFT JOIN landed_files f ON f.path = r.path
    WHERE r.product_id IS NOT NULL
)
WHERE rn = 1
