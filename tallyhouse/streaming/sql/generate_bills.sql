-- The new bills once all generate_bill requests have arrived in order.
WITH priced AS (
    SELECT seq, appt_id, patient_id,
           (SELECT coalesce(sum(qty::BIGINT * cost_price), 0)
            FROM care_records r JOIN products ON product_id = medicine_id
            WHERE lower(rtrim(kind)) = 'prescription' AND r.appt_id = a.appt_id) AS medicines,
           (SELECT coalesce(sum(test_cost), 0) FROM care_records r
            WHERE lower(rtrim(kind)) = 'lab_test' AND r.patient_id = a.patient_id) AS tests
    FROM (SELECT DISTINCT seq, appt_id FROM requests WHERE lower(rtrim(kind)) = 'generate_bill')
    JOIN appointments a USING (appt_id)
)
SELECT seq,
       (SELECT coalesce(max(record_id), 0) FROM care_records) + row_number() OVER (ORDER BY seq)
           AS bill_id,
       appt_id, patient_id, (500 + medicines + tests)::DECIMAL(10, 2) AS total_amount,
       'unpaid' AS payment_status
FROM priced
WHERE abs(medicines) < 1000000 AND abs(tests) < 1000000
