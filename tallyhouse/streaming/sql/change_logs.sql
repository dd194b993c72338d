-- The four change logs once the whole feed has arrived.
WITH feed AS (
    SELECT DISTINCT *, lower(rtrim(table_name)) || ' ' || lower(rtrim(op)) AS event FROM row_changes
)
SELECT 'balance_audit' AS log_name, seq, account_no AS row_key, old_row.balance AS old_value,
       new_row.balance AS new_value, NULL::VARCHAR AS action, NULL::BIGINT AS reorder_qty, changed_at
FROM feed
WHERE event = 'accounts update' AND old_row.balance <> new_row.balance
UNION ALL
SELECT 'stock_audit', seq, product_id, old_row.stock_qty, new_row.stock_qty,
       if(new_row.stock_qty < old_row.stock_qty, 'STOCK_REDUCED', 'STOCK_ADDED'), NULL, changed_at
FROM feed
WHERE event = 'products update' AND old_row.stock_qty <> new_row.stock_qty
UNION ALL
SELECT 'patient_audit', seq, person_id, NULL, NULL, 'NEW_PATIENT_REGISTERED', NULL, changed_at
FROM feed
WHERE event = 'people insert'
UNION ALL
SELECT 'reorder_log', seq, product_id, NULL, new_row.stock_qty, NULL,
       3 * new_row.reorder_level::BIGINT, changed_at
FROM feed
WHERE event = 'products update'
  AND old_row.stock_qty > old_row.reorder_level AND new_row.stock_qty <= new_row.reorder_level
