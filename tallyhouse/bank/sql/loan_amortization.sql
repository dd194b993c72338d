-- Repayment schedules, stepped month by month in whole cents.
WITH RECURSIVE terms AS (
    SELECT loan_id, disbursed_on, tenure_months, (interest_rate * 100)::BIGINT AS rate,
           (emi_amount * 100)::BIGINT AS emi, (principal * 100)::BIGINT AS borrowed
    FROM loans
    WHERE lower(rtrim(status)) = 'active' AND disbursed_on IS NOT NULL AND principal > 0
      AND tenure_months > 0 AND interest_rate >= 0 AND emi > (borrowed * rate + 60000) // 120000
), steps (loan_id, instalment, interest, payment, debt) AS (
    SELECT loan_id, 0, 0::BIGINT, 0::BIGINT, borrowed FROM terms
    UNION ALL
    SELECT loan_id, instalment + 1,
           (debt * rate + 60000) // 120000 AS charged,
           if(instalment + 1 = tenure_months, debt + charged, least(emi, debt + charged)) AS paid,
           debt + charged - paid
    FROM steps
    JOIN terms USING (loan_id)
    WHERE debt > 0
)
SELECT loan_id, instalment, (disbursed_on + to_months(instalment))::DATE AS due_date,
       (interest * 0.01)::DECIMAL(38, 2) AS interest,
       (payment * 0.01)::DECIMAL(38, 2) AS payment,
       (debt * 0.01)::DECIMAL(38, 2) AS remaining
FROM steps
JOIN terms USING (loan_id)
WHERE instalment > 0
