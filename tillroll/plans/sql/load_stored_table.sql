-- uses: json_lines, objects, items
SELECT customer_id, date_of_purchase, price, product_id, date, NULL::VARCHAR AS store_id FROM items WHERE dir_date < DATE '2022-01-01'
UNION ALL
SELECT customer_id, date_of_purchase, price, product_id, date, store_id FROM items WHERE dir_date >= DATE '2022-01-01'
