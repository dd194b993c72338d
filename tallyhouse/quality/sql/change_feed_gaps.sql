-- Changes whose old value doesn't continue the previous change of their row.
WITH watched (seq, table_name, row_key, old_value, new_value) AS (
    SELECT seq, 'accounts', account_no, old_row.balance, new_row.balance
    FROM row_changes WHERE lower(rtrim(table_name)) = 'accounts'
    UNION
    SELECT seq, 'products', product_id, old_row.stock_qty, new_row.stock_qty
    FROM row_changes WHERE lower(rtrim(table_name)) = 'products'
)
SELECT seq, table_name, row_key, lag(seq) OVER history AS previous_seq,
       lag(new_value) OVER history AS expected, old_value AS found
FROM watched
WHERE row_key IS NOT NULL
WINDOW history AS (PARTITION BY table_name, row_key ORDER BY seq)
QUALIFY previous_seq IS NOT NULL AND expected IS DISTINCT FROM found
