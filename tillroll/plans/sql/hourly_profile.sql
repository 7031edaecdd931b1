-- uses: json_lines, objects, items, baskets
SELECT isodow(ts)::INTEGER AS weekday, hour(ts)::INTEGER AS hour, count(*) AS baskets, sum(value) AS revenue
FROM (
    SELECT value,
           TRY_CAST(regexp_extract(date_of_purchase, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]{1,9})?$', 1)
                    || ' ' ||
                    regexp_extract(date_of_purchase, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]{1,9})?$', 2) AS TIMESTAMP) AS ts
    FROM baskets
    WHERE regexp_full_match(date_of_purchase, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?')
)
WHERE ts IS NOT NULL
GROUP BY 1, 2
