WITH delivered AS (
    SELECT DISTINCT regexp_extract(path, '/transactions-([0-9]+)', 1) AS site,
           TRY_CAST(regexp_extract(path, 'd=([0-9-]{10})', 1) AS DATE) AS day
    FROM landed_files
    WHERE regexp_full_match(path, 'landing/sales/transactions/d=[0-9]{4}-[0-9]{2}-[0-9]{2}/transactions-[0-9]+(-resent)?\.json')
), missing AS (
    SELECT site, d::DATE AS day
    FROM (SELECT site, min(day) AS first, max(day) AS last FROM delivered WHERE day IS NOT NULL GROUP BY site),
         LATERAL (SELECT unnest(generate_series(first, last, INTERVAL 1 DAY)) AS d)
    EXCEPT
    SELECT site, day FROM delivered
)
SELECT site, min(day) AS first_missing, max(day) AS last_missing, count(*)::INTEGER AS days
FROM (SELECT site, day, day - row_number() OVER (PARTITION BY site ORDER BY day)::INTEGER AS run FROM missing)
GROUP BY site, run
