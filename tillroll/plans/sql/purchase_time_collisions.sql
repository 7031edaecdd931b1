-- uses: json_lines, objects, items
SELECT date_of_purchase, count(DISTINCT customer_id) AS customers, count(*) AS item_rows
FROM items WHERE date_of_purchase IS NOT NULL
GROUP BY date_of_purchase HAVING count(DISTINCT customer_id) >= 2
