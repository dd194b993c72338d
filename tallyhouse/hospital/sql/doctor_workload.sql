-- Each doctor's monthly visits, severe cases and billings.
WITH visits AS (
    SELECT appt_id, doctor_id, appt_date, a.patient_id, total_amount, lower(rtrim(status)) AS status,
           lower(rtrim(kind)) AS kind, lower(rtrim(severity)) AS severity
    FROM appointments a
    LEFT JOIN care_records USING (appt_id)
)
SELECT doctor_id, strftime(appt_date, '%Y-%m') AS month,
       count(DISTINCT appt_id) AS appointment_count,
       count(DISTINCT appt_id) FILTER (status = 'completed') AS completed,
       count(DISTINCT appt_id) FILTER (status = 'cancelled') AS cancelled,
       count(DISTINCT patient_id) AS patient_count,
       count(*) FILTER (kind = 'diagnosis' AND severity = 'severe') AS severe_diagnoses,
       coalesce(sum(total_amount) FILTER (kind = 'bill'), 0) AS billed_amount,
       completed - count(DISTINCT appt_id) FILTER (status = 'completed' AND kind = 'bill')
           AS unbilled_visits
FROM visits
GROUP BY 1, 2
