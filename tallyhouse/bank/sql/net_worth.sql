-- Balances against active loans. The join repeats an owner's loans for each merged account.
SELECT a.cust_id, p.full_name, a.account_type, a.balance,
       coalesce(sum(l.principal), 0) AS total_loans,
       a.balance - total_loans AS net_worth
FROM accounts a
JOIN people p ON p.person_id = a.cust_id AND lower(rtrim(p.kyc_status)) = 'verified'
LEFT JOIN (FROM loans WHERE lower(rtrim(status)) = 'active') l USING (cust_id)
GROUP BY a.cust_id, p.full_name, a.account_type, a.balance
