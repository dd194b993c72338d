-- Accounts after the low savings accounts have been frozen.
SELECT account_no, balance, if(low, 'frozen', status) AS status, low AS updated
FROM (SELECT *, (type_id = 1 AND balance < 1000) IS TRUE AS low FROM accounts)
