-- The replica once the whole feed has arrived.
WITH latest AS (
    SELECT DISTINCT ON (account_no) account_no, seq, lower(rtrim(op)) AS op, new_row
    FROM row_changes
    WHERE lower(rtrim(table_name)) = 'accounts' AND account_no IS NOT NULL
    ORDER BY seq DESC
)
SELECT account_no, cust_id, balance, status, NULL::BIGINT AS last_seq
FROM accounts
ANTI JOIN latest USING (account_no)
UNION ALL
SELECT account_no, cust_id, new_row.balance, new_row.status, seq
FROM latest
LEFT JOIN accounts USING (account_no)
WHERE op <> 'delete'
