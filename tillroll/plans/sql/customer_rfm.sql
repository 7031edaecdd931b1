-- uses: json_lines, objects, items
SELECT customer_id, (DATE '2023-01-01' - max(date))::INTEGER AS recency_days, count(*) AS frequency, sum(value) AS monetary
FROM (
    SELECT customer_id, date_of_purchase, min(date) AS date, coalesce(sum(price), 0) AS value
    FROM items
    WHERE customer_id IS NOT NULL AND date_of_purchase IS NOT NULL AND date IS NOT NULL AND date < DATE '2023-01-01'
    GROUP BY customer_id, date_of_purchase
)
GROUP BY customer_id
