-- Accounts above the exact mean of the active ones, compared by multiplying out.
WITH active AS (SELECT balance FROM accounts WHERE lower(rtrim(status)) = 'active')
SELECT account_no, balance
FROM accounts
WHERE balance * (SELECT count(balance) FROM active) > (SELECT sum(balance) FROM active)
