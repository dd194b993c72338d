-- Bills after the settle_bills requests.
WITH marked AS (
    SELECT *, EXISTS (FROM requests r
                      WHERE lower(rtrim(r.kind)) = 'settle_bills' AND person_id = patient_id) AS hit
    FROM care_records
    WHERE lower(rtrim(kind)) = 'bill'
)
SELECT record_id AS bill_id, patient_id, total_amount,
       if(hit, 'paid', payment_status) AS payment_status, hit AS updated
FROM marked
