-- The second quarter of 2025 from one closing balance per account and day, in whole cents.
WITH days AS (
    SELECT account_no, interest_rate, min_balance,
           DATE '2025-04-01' + unnest(range(91))::INTEGER AS day
    FROM accounts
), stamped AS (
    SELECT account_no, txn_date::DATE AS day,
           last(balance_after ORDER BY txn_date, txn_id) AS balance
    FROM bank_transactions
    WHERE txn_date IS NOT NULL AND balance_after IS NOT NULL
    GROUP BY 1, 2
), sums AS (
    SELECT d.account_no,
           (sum(coalesce(balance, 0)) * 100)::HUGEINT AS held,
           (sum(greatest(balance, 0)) * 100)::HUGEINT * (interest_rate * 100)::HUGEINT AS earned,
           count(*) FILTER (coalesce(balance, 0) < min_balance) AS days_below
    FROM days d
    ASOF LEFT JOIN stamped s ON d.account_no = s.account_no AND d.day >= s.day
    GROUP BY d.account_no, interest_rate
)
SELECT account_no,
       (sign(held) * ((2 * abs(held) + 91) // 182) * 0.01)::DECIMAL(38, 2) AS average_balance,
       (sign(earned) * ((abs(earned) + 1825000) // 3650000) * 0.01)::DECIMAL(38, 2) AS interest,
       days_below::INTEGER AS days_below_minimum
FROM sums
