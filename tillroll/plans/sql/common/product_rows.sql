SELECT d.path, d.line_no,
       CASE WHEN coalesce(list_position(h.fields, 'product_id'), 0) > 0 THEN d.fields[list_position(h.fields, 'product_id')] END AS product_id,
       CASE WHEN coalesce(list_position(h.fields, 'product_description'), 0) > 0 THEN d.fields[list_position(h.fields, 'product_description')] END AS product_description,
       CASE WHEN coalesce(list_position(h.fields, 'product_category'), 0) > 0 THEN d.fields[list_position(h.fields, 'product_category')] END AS product_category
FROM product_fields d
JOIN product_fields h ON h.path = d.path AND h.line_no = 1
WHERE d.line_no > 1
  AND NOT regexp_full_match(d.line, '[ \t\r]*')
  AND len(d.fields) = len(h.fields)
