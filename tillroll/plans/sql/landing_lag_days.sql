-- uses: json_lines, objects
WITH dated AS (
    SELECT dir_date,
           CASE WHEN regexp_matches(json_extract_string(obj, '$.date_of_purchase'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}( |T|$)')
                THEN TRY_CAST(substr(json_extract_string(obj, '$.date_of_purchase'), 1, 10) AS DATE) END AS pdate
    FROM objects
), lagged AS (
    SELECT (dir_date - pdate)::INTEGER AS lag_days FROM dated WHERE pdate IS NOT NULL AND dir_date IS NOT NULL
)
SELECT lag_days, count(*) AS lines, count(*) / (SELECT count(*)::DOUBLE FROM lagged) AS share
FROM lagged GROUP BY lag_days
