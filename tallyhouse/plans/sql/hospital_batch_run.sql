-- Each patient after visits are completed, bills are settled and new bills are generated.
WITH calls AS (
    SELECT DISTINCT seq, lower(rtrim(kind)) AS kind, appt_id, person_id FROM requests
), records AS (
    SELECT * REPLACE (lower(rtrim(kind)) AS kind) FROM care_records
), priced AS (
    SELECT patient_id,
           (SELECT coalesce(sum(qty::BIGINT * cost_price), 0)
            FROM records r JOIN products ON product_id = medicine_id
            WHERE r.kind = 'prescription' AND r.appt_id = a.appt_id) AS medicines,
           (SELECT coalesce(sum(test_cost), 0) FROM records r
            WHERE r.kind = 'lab_test' AND r.patient_id = a.patient_id) AS tests
    FROM calls
    JOIN appointments a USING (appt_id)
    WHERE kind = 'generate_bill'
), facts AS (
    SELECT patient_id, true AS bill, total_amount AS amount,
           lower(rtrim(payment_status)) = 'unpaid' AND NOT EXISTS (
               FROM calls c WHERE c.kind = 'settle_bills' AND person_id = patient_id) AS unpaid
    FROM records
    WHERE kind = 'bill'
    UNION ALL BY NAME
    SELECT patient_id, true AS bill, 500 + medicines + tests AS amount, true AS unpaid
    FROM priced
    WHERE abs(medicines) < 1000000 AND abs(tests) < 1000000
    UNION ALL BY NAME
    SELECT patient_id,
           lower(rtrim(status)) = 'completed' OR appt_id IN (
               SELECT appt_id FROM calls WHERE kind = 'complete_appointment') AS completed,
           appt_id IN (SELECT appt_id FROM records
                       WHERE kind = 'diagnosis' AND lower(rtrim(severity)) = 'severe') AS severe
    FROM appointments
)
SELECT patient_id, count(*) FILTER (completed) AS completed_visits, count(bill) AS bill_count,
       coalesce(sum(amount), 0) AS total_billed,
       coalesce(sum(amount) FILTER (unpaid), 0) AS unpaid_amount,
       count(*) FILTER (severe) > 0 OR total_billed > 3000 AS high_risk
FROM facts
JOIN people ON person_id = patient_id
GROUP BY patient_id
