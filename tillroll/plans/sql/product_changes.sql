-- uses: product_fields, product_rows
WITH firsts AS (
    SELECT product_id, regexp_extract(path, '([^/]*)$', 1) AS file, product_description, product_category,
           row_number() OVER (PARTITION BY product_id, path ORDER BY line_no) AS rn
    FROM product_rows WHERE product_id IS NOT NULL
)
SELECT o.product_id, o.product_description AS old_description, n.product_description AS new_description,
       o.product_category AS old_category, n.product_category AS new_category
FROM firsts o JOIN firsts n ON n.product_id = o.product_id
WHERE o.file = 'products.csv' AND o.rn = 1 AND n.file = 'products-2.csv' AND n.rn = 1
  AND (o.product_description IS DISTINCT FROM n.product_description OR o.product_category IS DISTINCT FROM n.product_category)
