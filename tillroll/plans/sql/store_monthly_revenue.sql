-- uses: json_lines, objects, items
SELECT store_id, date_trunc('month', date)::DATE AS month, count(*) AS item_rows, coalesce(sum(price), 0) AS revenue,
       count(DISTINCT CASE WHEN customer_id IS NOT NULL AND date_of_purchase IS NOT NULL THEN (customer_id, date_of_purchase) END) AS baskets
FROM items WHERE store_id IS NOT NULL AND date IS NOT NULL
GROUP BY 1, 2
