-- uses: json_lines, objects, items
SELECT customer_id, date_of_purchase, price, product_id, date
FROM items
QUALIFY customer_id IS NULL OR date_of_purchase IS NULL
     OR (landed_at, path, line_no) = min((landed_at, path, line_no)) OVER (PARTITION BY customer_id, date_of_purchase)
