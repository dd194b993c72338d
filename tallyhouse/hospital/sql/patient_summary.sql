-- Visits, lab tests and bills of every person.
WITH records AS (
    SELECT patient_id, lower(rtrim(kind)) AS kind, total_amount FROM care_records
), counted AS (
    SELECT person_id, full_name, blood_group,
           (SELECT count(*) FROM appointments WHERE patient_id = person_id) AS visits,
           (SELECT count(*) FROM records WHERE patient_id = person_id AND kind = 'lab_test') AS tests,
           (SELECT coalesce(sum(total_amount), 0) FROM records
            WHERE patient_id = person_id AND kind = 'bill') AS billed
    FROM people
)
SELECT person_id AS patient_id, full_name, blood_group, visits AS total_visits,
       tests AS total_lab_tests, billed * greatest(visits, 1) * greatest(tests, 1) AS total_billed,
       billed AS billed_once
FROM counted
