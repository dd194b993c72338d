-- Products after the last change of each in the feed.
WITH latest AS (
    SELECT DISTINCT ON (product_id) product_id, seq, lower(rtrim(op)) AS op, new_row
    FROM row_changes
    WHERE lower(rtrim(table_name)) = 'products' AND product_id IS NOT NULL
    ORDER BY seq DESC
)
SELECT product_id, sku, stock_qty, reorder_level, selling_price, NULL::BIGINT AS last_seq
FROM products
ANTI JOIN latest USING (product_id)
UNION ALL
SELECT product_id, sku, new_row.stock_qty, new_row.reorder_level, new_row.selling_price, seq
FROM latest
LEFT JOIN products USING (product_id)
WHERE op <> 'delete'
