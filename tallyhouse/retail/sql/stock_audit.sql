-- The numbered stock changes of the change feed.
SELECT row_number() OVER (ORDER BY seq) AS audit_id, seq, product_id,
       old_row.stock_qty AS old_stock, new_row.stock_qty AS new_stock,
       if(new_stock < old_stock, 'STOCK_REDUCED', 'STOCK_ADDED') AS action_type, changed_at
FROM (SELECT DISTINCT * FROM row_changes)
WHERE lower(rtrim(table_name)) = 'products' AND lower(rtrim(op)) = 'update'
  AND old_stock <> new_stock
