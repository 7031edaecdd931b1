-- uses: json_lines, objects, items, product_fields, product_rows, product_lookup
WITH per AS (
    SELECT date_trunc('month', i.date)::DATE AS month, l.category, coalesce(sum(i.price), 0) AS revenue
    FROM items i LEFT JOIN product_lookup l ON l.product_id = i.product_id
    WHERE i.date IS NOT NULL
    GROUP BY 1, 2
)
SELECT month, category, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY month) <> 0 THEN revenue / sum(revenue) OVER (PARTITION BY month) END AS share
FROM per
