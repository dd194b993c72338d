-- Each reorder alert with its recovery and the lowest stock until then.
WITH updates AS (
    SELECT DISTINCT * FROM row_changes
    WHERE lower(rtrim(table_name)) = 'products' AND lower(rtrim(op)) = 'update'
      AND product_id IS NOT NULL
), alerts AS (
    SELECT seq, product_id, changed_at,
           (SELECT min(u.seq) FROM updates u
            WHERE u.product_id = a.product_id AND u.seq > a.seq
              AND u.new_row.stock_qty > u.new_row.reorder_level) AS recovery
    FROM updates a
    WHERE old_row.stock_qty > old_row.reorder_level AND new_row.stock_qty <= new_row.reorder_level
)
SELECT seq, product_id, changed_at AS started_at,
       (SELECT u.changed_at FROM updates u WHERE u.seq = recovery) AS recovered_at,
       (SELECT min(u.new_row.stock_qty) FROM updates u
        WHERE u.product_id = a.product_id AND u.seq >= a.seq
          AND (recovery IS NULL OR u.seq < recovery)) AS lowest_stock
FROM alerts a
