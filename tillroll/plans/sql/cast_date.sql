-- uses: json_lines
WITH recs AS (
    SELECT line::JSON AS obj FROM json_lines
    WHERE NOT regexp_full_match(line, '[ \t\r]*')
      AND coalesce(CASE WHEN json_valid(line) THEN json_type(line::JSON) = 'OBJECT' ELSE false END, false)
), exploded AS (
    SELECT json_extract_string(obj, '$.customer_id') AS customer_id,
           json_extract_string(obj, '$.date_of_purchase') AS date_of_purchase,
           unnest(list_transform(json_extract(obj, '$.basket[*]'),
               lambda e: CASE WHEN json_type(e) = 'OBJECT' THEN
                   struct_pack(price := json_extract_string(e, '$.price'), product_id := json_extract_string(e, '$.product_id')) END)) AS basket_element
    FROM recs WHERE json_type(obj, '$.basket') = 'ARRAY'
)
SELECT customer_id, date_of_purchase, basket_element.price AS price, basket_element.product_id AS product_id,
       CASE WHEN regexp_matches(date_of_purchase, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( |T|$)') THEN TRY_CAST(substr(date_of_purchase, 1, 10) AS DATE) END AS date
FROM exploded
