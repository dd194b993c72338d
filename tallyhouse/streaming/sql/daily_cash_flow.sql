-- Cash flow per account and day once the whole ledger has arrived.
WITH ledger AS (SELECT DISTINCT *, lower(rtrim(txn_type)) AS kind FROM bank_transactions)
SELECT account_no, txn_date::DATE AS txn_day, count(*) AS txn_count,
       coalesce(sum(amount) FILTER (kind IN ('deposit', 'transfer_in')), 0) AS credits,
       coalesce(sum(amount) FILTER (kind IN ('withdrawal', 'transfer_out')), 0) AS debits,
       credits - debits AS net_flow
FROM ledger
WHERE txn_date IS NOT NULL
GROUP BY 1, 2
