-- uses: json_lines, objects, items, customer_fields, customer_text, customer_rows, product_fields, product_rows
SELECT 'transactions' AS table_name, f.format, (SELECT count(*) FROM items) AS row_count FROM (VALUES ('parquet'), ('orc'), ('json'), ('csv')) f(format)
UNION ALL
SELECT 'customers', f.format, (SELECT count(*) FROM customer_rows) FROM (VALUES ('parquet'), ('orc'), ('json'), ('csv')) f(format)
UNION ALL
SELECT 'products', f.format, (SELECT count(*) FROM product_rows) FROM (VALUES ('parquet'), ('orc'), ('json'), ('csv')) f(format)
