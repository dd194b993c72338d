-- What is wrong with each stored bill.
WITH bills AS (FROM care_records WHERE lower(rtrim(kind)) = 'bill'), findings (record_id, finding) AS (
    SELECT record_id, 'total differs from its parts'
    FROM bills WHERE total_amount IS DISTINCT FROM consultation_fee + medicine_cost + lab_cost
    UNION
    SELECT record_id, 'visit is missing' FROM bills ANTI JOIN appointments USING (appt_id)
    UNION
    SELECT b.record_id, 'visit was billed before'
    FROM bills b WHERE appt_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY appt_id ORDER BY billed_at NULLS LAST, record_id) > 1
    UNION
    SELECT record_id, 'visit of another patient'
    FROM bills b JOIN appointments a USING (appt_id) WHERE a.patient_id <> b.patient_id
    UNION
    SELECT record_id, 'visit was cancelled'
    FROM bills JOIN appointments USING (appt_id) WHERE lower(rtrim(status)) = 'cancelled'
)
SELECT record_id AS bill_id, finding, patient_id, appt_id, total_amount
FROM findings
JOIN bills USING (record_id)
