-- uses: json_lines, objects, items
SELECT customer_id, date_of_purchase, price, product_id, date FROM items WHERE landed_at < TIMESTAMPTZ '2022-01-01 00:00:00+00'
UNION ALL
SELECT customer_id, date_of_purchase, price, product_id, date FROM items
WHERE date_of_purchase IS NULL
   OR date_of_purchase NOT IN (SELECT date_of_purchase FROM items WHERE landed_at < TIMESTAMPTZ '2022-01-01 00:00:00+00' AND date_of_purchase IS NOT NULL)
