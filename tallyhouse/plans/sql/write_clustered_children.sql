-- Rows, lookup values and the largest group of each clustered child table.
WITH stored (table_name, value) AS (
    SELECT 'po_items', unnest(po_items).sku FROM purchase_orders
    UNION ALL SELECT 'prescriptions', appt_id FROM care_records WHERE lower(rtrim(kind)) = 'prescription'
    UNION ALL SELECT 'bills', patient_id FROM care_records WHERE lower(rtrim(kind)) = 'bill'
), sizes AS (
    SELECT table_name, value, count(*) AS size FROM stored GROUP BY ALL
    UNION ALL
    SELECT unnest(['po_items', 'prescriptions', 'bills']), NULL, 0
)
SELECT table_name, sum(size)::BIGINT AS row_count, count(value) AS lookup_values,
       max(if(value IS NULL, 0, size)) AS largest_group
FROM sizes
GROUP BY ALL
