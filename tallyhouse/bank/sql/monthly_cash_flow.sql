-- Cash flow per account and month, with each transaction once.
WITH ledger AS (SELECT DISTINCT *, lower(rtrim(txn_type)) AS kind FROM bank_transactions)
SELECT account_no, strftime(txn_date, '%Y-%m') AS month, count(*) AS txn_count,
       coalesce(sum(amount) FILTER (kind IN ('deposit', 'transfer_in')), 0) AS credits,
       coalesce(sum(amount) FILTER (kind IN ('withdrawal', 'transfer_out')), 0) AS debits,
       credits - debits AS net_flow
FROM ledger
GROUP BY 1, 2
