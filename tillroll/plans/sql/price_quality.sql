-- uses: json_lines, objects, items
SELECT date_trunc('month', dir_date)::DATE AS dir_month, count(*) AS item_rows,
       count(*) FILTER (WHERE price IS NULL) AS null_price,
       count(*) FILTER (WHERE price <= 0) AS nonpositive_price,
       count(*) FILTER (WHERE product_id IS NULL) AS null_product
FROM items GROUP BY 1
