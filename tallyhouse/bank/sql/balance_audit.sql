-- The numbered balance changes of the change feed.
SELECT row_number() OVER (ORDER BY seq) AS audit_id, seq, account_no,
       old_row.balance AS old_balance, new_row.balance AS new_balance, changed_at
FROM (SELECT DISTINCT * FROM row_changes)
WHERE lower(rtrim(table_name)) = 'accounts' AND lower(rtrim(op)) = 'update'
  AND old_row.balance <> new_row.balance
