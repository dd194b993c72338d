-- Rows that share a value which should be unique. Nulls form a group too.
WITH checked (table_name, column_name, id, value) AS (
    SELECT 'people', 'email', person_id, email FROM people
    UNION ALL SELECT 'people', 'pan_number', person_id, pan_number FROM people
    UNION ALL SELECT 'products', 'sku', product_id, sku FROM products
)
SELECT table_name, column_name, id::VARCHAR AS row_key,
       count(*) OVER (PARTITION BY column_name, lower(rtrim(value, ' '))) AS shared_by
FROM checked
QUALIFY shared_by > 1
