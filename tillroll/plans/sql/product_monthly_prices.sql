-- uses: json_lines, objects, items
SELECT product_id, date_trunc('month', date)::DATE AS month, count(*) AS items, min(price) AS min_price,
       max(price) AS max_price, avg(price) AS avg_price
FROM items WHERE product_id IS NOT NULL AND date IS NOT NULL AND price IS NOT NULL
GROUP BY 1, 2
