-- uses: json_lines, objects, items, baskets
WITH b AS (
    SELECT date_trunc('month', date)::DATE AS month, value,
           row_number() OVER (PARTITION BY date_trunc('month', date) ORDER BY value) AS r,
           count(*) OVER (PARTITION BY date_trunc('month', date)) AS n
    FROM baskets WHERE date IS NOT NULL
)
SELECT month, any_value(n) AS baskets,
       max(value) FILTER (WHERE r = ceil(0.5 * n)) AS p50,
       max(value) FILTER (WHERE r = ceil(0.9 * n)) AS p90,
       max(value) FILTER (WHERE r = ceil(0.99 * n)) AS p99
FROM b GROUP BY month
