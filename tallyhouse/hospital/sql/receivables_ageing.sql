-- Open bills per department and band of age on 2025-07-01.
WITH open_bills AS (
    SELECT *, DATE '2025-07-01' - billed_at::DATE AS age
    FROM care_records
    WHERE lower(rtrim(kind)) = 'bill' AND lower(rtrim(payment_status)) IN ('unpaid', 'partial')
)
SELECT department,
       CASE WHEN age > 90 THEN 'over 90' WHEN age > 60 THEN '61-90' WHEN age > 30 THEN '31-60'
            WHEN age <= 30 THEN '0-30' ELSE 'unknown' END AS age_band,
       count(*) AS bill_count, count(DISTINCT b.patient_id) AS patient_count,
       coalesce(sum(total_amount), 0) AS open_amount
FROM open_bills b
LEFT JOIN appointments USING (appt_id)
GROUP BY ALL
