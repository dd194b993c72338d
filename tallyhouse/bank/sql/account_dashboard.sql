-- Accounts with their owner and their number of distinct transactions.
SELECT account_no, full_name, email, account_type, balance, status, interest_rate,
       (SELECT count(DISTINCT txn_id) FROM bank_transactions t WHERE t.account_no = a.account_no)
           AS total_transactions
FROM accounts a
JOIN people ON person_id = cust_id
