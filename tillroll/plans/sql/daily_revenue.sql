-- uses: json_lines, objects, items
SELECT date, count(*) AS item_rows,
       count(DISTINCT CASE WHEN customer_id IS NOT NULL AND date_of_purchase IS NOT NULL THEN (customer_id, date_of_purchase) END) AS baskets,
       count(DISTINCT customer_id) AS customers, coalesce(sum(price), 0) AS revenue
FROM items WHERE date IS NOT NULL GROUP BY date
