-- uses: json_lines, objects, items
WITH months AS (
    SELECT customer_id, date_trunc('month', date)::DATE AS month, coalesce(sum(price), 0) AS revenue
    FROM items WHERE date IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY 1, 2
), firsts AS (SELECT customer_id, min(month) AS cohort_month FROM months GROUP BY 1)
SELECT m.month, count(*) AS customers, count(*) FILTER (WHERE m.month = f.cohort_month) AS new_customers,
       count(*) - count(*) FILTER (WHERE m.month = f.cohort_month) AS returning_customers, sum(m.revenue) AS revenue
FROM months m JOIN firsts f USING (customer_id)
GROUP BY m.month
