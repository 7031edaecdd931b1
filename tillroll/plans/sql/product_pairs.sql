-- uses: json_lines, objects, items
WITH bp AS (
    SELECT DISTINCT customer_id, date_of_purchase, product_id FROM items
    WHERE customer_id IS NOT NULL AND date_of_purchase IS NOT NULL AND product_id IS NOT NULL
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets
    FROM bp a JOIN bp b ON a.customer_id = b.customer_id AND a.date_of_purchase = b.date_of_purchase
    WHERE a.product_id < b.product_id
    GROUP BY 1, 2
)
SELECT rank::INTEGER AS rank, product_a, product_b, baskets
FROM (SELECT *, row_number() OVER (ORDER BY baskets DESC, product_a, product_b) AS rank FROM pairs)
WHERE rank <= 100
