-- Nulls in required columns.
WITH checked AS (
    SELECT 'people' AS table_name, person_id AS id,
           MAP {'full_name': full_name IS NULL, 'email': email IS NULL} AS missing
    FROM people
    UNION ALL
    SELECT 'products', product_id,
           MAP {'sku': sku IS NULL, 'product_name': product_name IS NULL,
                'selling_price': selling_price IS NULL}
    FROM products
    UNION ALL
    SELECT 'sales_orders', order_id, MAP {'customer_id': customer_id IS NULL} FROM sales_orders
    UNION ALL
    SELECT 'order_items', item_id,
           MAP {'order_id': order_id IS NULL, 'product_id': product_id IS NULL,
                'quantity': quantity IS NULL, 'unit_price': unit_price IS NULL}
    FROM order_items
    UNION ALL
    SELECT 'care_records', record_id,
           CASE lower(rtrim(kind))
               WHEN 'diagnosis'
                   THEN MAP {'appt_id': appt_id IS NULL, 'description': description IS NULL}
               WHEN 'prescription'
                   THEN MAP {'appt_id': appt_id IS NULL, 'medicine_id': medicine_id IS NULL}
               WHEN 'lab_test' THEN MAP {'patient_id': patient_id IS NULL}
               WHEN 'bill' THEN MAP {'patient_id': patient_id IS NULL}
           END
    FROM care_records
)
SELECT table_name, finding.key AS column_name, id::VARCHAR AS row_key
FROM (SELECT *, unnest(map_entries(missing)) AS finding FROM checked)
WHERE finding.value
