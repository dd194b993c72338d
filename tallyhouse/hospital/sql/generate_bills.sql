-- The bill, if any, of each generate_bill request.
WITH wanted AS (
    SELECT DISTINCT seq, appt_id FROM requests WHERE lower(rtrim(kind)) = 'generate_bill'
), priced AS (
    SELECT seq, patient_id,
           (SELECT coalesce(sum(qty::BIGINT * cost_price), 0)
            FROM care_records r JOIN products ON product_id = medicine_id
            WHERE lower(rtrim(kind)) = 'prescription' AND r.appt_id = a.appt_id) AS medicines,
           (SELECT coalesce(sum(test_cost), 0) FROM care_records r
            WHERE lower(rtrim(kind)) = 'lab_test' AND r.patient_id = a.patient_id) AS tests
    FROM wanted
    JOIN appointments a USING (appt_id)
), bills AS (
    SELECT seq,
           (SELECT coalesce(max(record_id), 0) FROM care_records) + row_number() OVER (ORDER BY seq)
               AS bill_id,
           patient_id, medicines::DECIMAL(8, 2) AS medicine_cost, tests::DECIMAL(8, 2) AS lab_cost,
           (500 + medicines + tests)::DECIMAL(10, 2) AS total_amount,
           'Bill generated: Rs.' || total_amount AS message
    FROM priced
    WHERE abs(medicines) < 1000000 AND abs(tests) < 1000000
)
SELECT * EXCLUDE (appt_id) FROM wanted LEFT JOIN bills USING (seq)
