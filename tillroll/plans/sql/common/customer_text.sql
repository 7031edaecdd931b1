SELECT d.path, d.line_no,
       CASE WHEN coalesce(list_position(h.fields, 'customer_id'), 0) > 0 THEN d.fields[list_position(h.fields, 'customer_id')] END AS customer_id,
       CASE WHEN coalesce(list_position(h.fields, 'loyalty_score'), 0) > 0 THEN d.fields[list_position(h.fields, 'loyalty_score')] END AS loyalty_score,
       CASE WHEN coalesce(list_position(h.fields, 'home_store'), 0) > 0 THEN d.fields[list_position(h.fields, 'home_store')] END AS home_store
FROM customer_fields d
JOIN customer_fields h ON h.path = d.path AND h.line_no = 1
WHERE d.line_no > 1
  AND NOT regexp_full_match(d.line, '[ \t\r]*')
  AND len(d.fields) = len(h.fields)
