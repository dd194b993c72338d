-- Late payments and defaults per loan type and quarter of payout.
WITH fared AS (
    SELECT lower(rtrim(loan_type)) AS loan_type, date_trunc('quarter', disbursed_on)::DATE AS quarter,
           len([e FOR e IN emi_payments IF e.paid_date > e.due_date]) > 0 AS late,
           len([e FOR e IN emi_payments
                IF lower(rtrim(e.status)) IN ('due', 'overdue') AND e.due_date < DATE '2025-07-01']) > 0 AS unpaid,
           lower(rtrim(status)) = 'defaulted' AS failed, principal
    FROM loans
)
SELECT loan_type, quarter, count(*) AS loan_count, count(*) FILTER (late) AS paid_late,
       count(*) FILTER (unpaid) AS overdue, count(*) FILTER (late OR unpaid) AS ever_late,
       count(*) FILTER (failed) AS defaulted, coalesce(sum(principal), 0) AS lent,
       coalesce(sum(principal) FILTER (failed), 0) AS lent_defaulted,
       (((20000 * defaulted + loan_count) // (2 * loan_count)) * 0.01)::DECIMAL(38, 2) AS default_pct
FROM fared
GROUP BY 1, 2
