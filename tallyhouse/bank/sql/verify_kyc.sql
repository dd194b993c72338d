-- People after the verify_kyc requests.
WITH marked AS (
    SELECT *, EXISTS (FROM requests r
                      WHERE lower(rtrim(kind)) = 'verify_kyc' AND r.person_id = p.person_id) AS hit
    FROM people p
)
SELECT person_id, if(hit, 'verified', kyc_status) AS kyc_status, hit AS updated FROM marked
