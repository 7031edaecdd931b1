-- uses: json_lines, objects, items
WITH months AS (
    SELECT customer_id, date_trunc('month', date)::DATE AS month, coalesce(sum(price), 0) AS revenue
    FROM items WHERE date IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY 1, 2
), firsts AS (SELECT customer_id, min(month) AS cohort_month FROM months GROUP BY 1)
SELECT f.cohort_month, m.month,
       ((year(m.month) - year(f.cohort_month)) * 12 + month(m.month) - month(f.cohort_month))::INTEGER AS months_since,
       count(*) AS active_customers,
       any_value(s.cohort_size) AS cohort_size
FROM months m JOIN firsts f USING (customer_id)
JOIN (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY 1) s ON s.cohort_month = f.cohort_month
GROUP BY f.cohort_month, m.month
