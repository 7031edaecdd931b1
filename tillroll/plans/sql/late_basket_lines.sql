-- uses: json_lines, objects
SELECT path, line_no, customer_id, date_of_purchase, dir_date, pdate, (dir_date - pdate)::INTEGER AS lag_days, landed_at
FROM (
    SELECT path, line_no, landed_at, dir_date,
           json_extract_string(obj, '$.customer_id') AS customer_id,
           json_extract_string(obj, '$.date_of_purchase') AS date_of_purchase,
           CASE WHEN regexp_matches(json_extract_string(obj, '$.date_of_purchase'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}( |T|$)')
                THEN TRY_CAST(substr(json_extract_string(obj, '$.date_of_purchase'), 1, 10) AS DATE) END AS pdate
    FROM objects
)
WHERE pdate IS NOT NULL AND dir_date > pdate
