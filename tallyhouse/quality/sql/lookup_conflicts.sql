-- Keys of the inlined lookup tables that have more than one description.
WITH described (table_name, id, variants, row_count) AS (
    SELECT 'account_types', type_id, count(DISTINCT (account_type, interest_rate, min_balance)), count(*)
    FROM accounts GROUP BY type_id
    UNION ALL
    SELECT 'categories', category_id, count(DISTINCT [category]), count(*)
    FROM products GROUP BY category_id
    UNION ALL
    SELECT 'suppliers', supplier_id, count(DISTINCT (supplier_name, supplier_city, supplier_rating)), count(*)
    FROM purchase_orders GROUP BY supplier_id
    UNION ALL
    SELECT 'doctors', doctor_id, count(DISTINCT [department]), count(*)
    FROM appointments GROUP BY doctor_id
)
SELECT table_name, id::VARCHAR AS row_key, variants, row_count
FROM described
WHERE id IS NOT NULL AND variants > 1
