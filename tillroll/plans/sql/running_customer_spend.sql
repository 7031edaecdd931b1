-- uses: json_lines, objects, items, baskets
SELECT customer_id, date_of_purchase, value,
       row_number() OVER w AS basket_no,
       sum(value) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_spend
FROM baskets
WINDOW w AS (PARTITION BY customer_id ORDER BY date_of_purchase COLLATE "C")
