-- The numbered registrations of the change feed.
SELECT row_number() OVER (ORDER BY seq) AS log_id, seq, person_id AS patient_id,
       'NEW_PATIENT_REGISTERED' AS action, changed_at
FROM (SELECT DISTINCT * FROM row_changes)
WHERE lower(rtrim(table_name)) = 'people' AND lower(rtrim(op)) = 'insert'
