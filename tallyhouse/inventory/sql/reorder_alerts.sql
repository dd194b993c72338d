-- The numbered falls to a reorder level in the change feed.
SELECT row_number() OVER (ORDER BY seq) AS reorder_id, seq, product_id,
       new_row.stock_qty AS stock_at_trigger, 3 * new_row.reorder_level::BIGINT AS reorder_qty,
       changed_at AS triggered_at
FROM (SELECT DISTINCT * FROM row_changes)
WHERE lower(rtrim(table_name)) = 'products' AND lower(rtrim(op)) = 'update'
  AND old_row.stock_qty > old_row.reorder_level AND new_row.stock_qty <= new_row.reorder_level
