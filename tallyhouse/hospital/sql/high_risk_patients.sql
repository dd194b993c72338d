-- Patients with a severe diagnosis or bills above 3000.
FROM (
    SELECT person_id AS patient_id, full_name, phone, blood_group,
           (SELECT count(*) FROM care_records JOIN appointments a USING (appt_id)
            WHERE a.patient_id = person_id AND lower(rtrim(kind)) = 'diagnosis'
              AND lower(rtrim(severity)) = 'severe') AS severe_diagnoses,
           (SELECT if(sum(total_amount) > 3000, sum(total_amount), NULL) FROM care_records r
            WHERE r.patient_id = person_id AND lower(rtrim(kind)) = 'bill') AS total_bill
    FROM people
)
WHERE severe_diagnoses > 0 OR total_bill IS NOT NULL
