-- Verified customers ranked by their balances minus their active loans.
WITH holdings AS (
    SELECT cust_id, true AS is_account, balance AS amount FROM accounts
    UNION ALL
    SELECT cust_id, false, principal FROM loans WHERE lower(rtrim(status)) = 'active'
), positions AS (
    SELECT cust_id,
           count(*) FILTER (is_account) AS account_count,
           coalesce(sum(amount) FILTER (is_account), 0) AS total_balance,
           count(*) FILTER (NOT is_account) AS active_loans,
           coalesce(sum(amount) FILTER (NOT is_account), 0) AS total_loans,
           total_balance - total_loans AS net_worth
    FROM holdings
    JOIN people ON person_id = cust_id AND lower(rtrim(kyc_status)) = 'verified'
    GROUP BY cust_id
)
SELECT *, rank() OVER (ORDER BY net_worth DESC) AS worth_rank FROM positions
