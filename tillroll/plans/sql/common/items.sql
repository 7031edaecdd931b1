SELECT o.path, o.line_no, o.landed_at, o.dir_date,
       json_extract_string(o.obj, '$.customer_id') AS customer_id,
       json_extract_string(o.obj, '$.date_of_purchase') AS date_of_purchase,
       CASE json_type(e.elem, '$.price')
           WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(e.elem, '$.price') AS INTEGER)
           WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(e.elem, '$.price') AS INTEGER)
           WHEN 'DOUBLE' THEN TRY_CAST(regexp_extract(json_extract(e.elem, '$.price')::VARCHAR, '^(-?[0-9]+)', 1) AS INTEGER)
           WHEN 'VARCHAR' THEN CASE
               WHEN regexp_full_match(json_extract_string(e.elem, '$.price'), '\s*[+-]?[0-9]+(\.[0-9]+)?\s*')
               THEN TRY_CAST(regexp_extract(json_extract_string(e.elem, '$.price'), '^\s*([+-]?[0-9]+)', 1) AS INTEGER)
           END
       END AS price,
       json_extract_string(e.elem, '$.product_id') AS product_id,
       CASE WHEN regexp_matches(json_extract_string(o.obj, '$.date_of_purchase'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}( |T|$)')
            THEN TRY_CAST(substr(json_extract_string(o.obj, '$.date_of_purchase'), 1, 10) AS DATE) END AS date,
       json_extract_string(o.obj, '$.store_id') AS store_id
FROM objects o,
     LATERAL (SELECT unnest(json_extract(o.obj, '$.basket[*]')) AS elem) e
WHERE json_type(o.obj, '$.basket') = 'ARRAY'
