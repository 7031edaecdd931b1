-- uses: json_lines, objects, items, product_fields, product_rows, product_lookup
WITH per AS (
    SELECT l.category, i.product_id, coalesce(sum(i.price), 0) AS revenue, count(*) AS item_rows
    FROM items i JOIN product_lookup l ON l.product_id = i.product_id
    WHERE l.category IS NOT NULL
    GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id) AS rank FROM per
)
SELECT category, rank::INTEGER AS rank, product_id, revenue, item_rows FROM ranked WHERE rank <= 10
