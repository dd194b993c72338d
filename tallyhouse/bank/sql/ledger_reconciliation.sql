-- Breaks in each account's running balance, and its difference from the stored balance.
WITH entries AS (
    SELECT *,
           CASE WHEN lower(rtrim(txn_type)) IN ('deposit', 'transfer_in', 'interest') THEN amount
                WHEN lower(rtrim(txn_type)) IN ('withdrawal', 'transfer_out') THEN -amount
           END + lag(balance_after) OVER history <> balance_after AS broken,
           row_number() OVER history AS place
    FROM (SELECT DISTINCT * FROM bank_transactions WHERE txn_date IS NOT NULL)
    WINDOW history AS (PARTITION BY account_no ORDER BY txn_date, txn_id)
)
SELECT account_no, count(txn_id) AS txn_count, count(*) FILTER (broken) AS breaks,
       first(txn_id ORDER BY place) FILTER (broken) AS first_break,
       last(balance_after ORDER BY place) FILTER (balance_after IS NOT NULL) AS ledger_balance,
       (balance - ledger_balance)::DECIMAL(38, 2) AS difference
FROM accounts
LEFT JOIN entries USING (account_no)
GROUP BY account_no, balance
