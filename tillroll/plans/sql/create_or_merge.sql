-- uses: json_lines, objects, items
SELECT 0::BIGINT AS version, 'WRITE' AS operation, 'date_of_purchase' AS keys,
       (SELECT count(*) FROM items WHERE landed_at < TIMESTAMPTZ '2022-01-01 00:00:00+00') AS source_rows, (SELECT count(*) FROM items WHERE landed_at < TIMESTAMPTZ '2022-01-01 00:00:00+00') AS inserted_rows
UNION ALL
SELECT 1, 'MERGE', 'date_of_purchase', (SELECT count(*) FROM items),
       (SELECT count(*) FROM items WHERE date_of_purchase IS NULL
           OR date_of_purchase NOT IN (SELECT date_of_purchase FROM items WHERE landed_at < TIMESTAMPTZ '2022-01-01 00:00:00+00' AND date_of_purchase IS NOT NULL))
UNION ALL
SELECT 2, 'MERGE', 'date_of_purchase', (SELECT count(*) FROM items), (SELECT count(*) FROM items WHERE date_of_purchase IS NULL)
