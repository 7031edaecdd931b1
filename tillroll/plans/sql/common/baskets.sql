SELECT customer_id, date_of_purchase, min(date) AS date, count(*) AS items, coalesce(sum(price), 0) AS value
FROM items
WHERE customer_id IS NOT NULL AND date_of_purchase IS NOT NULL
GROUP BY customer_id, date_of_purchase
