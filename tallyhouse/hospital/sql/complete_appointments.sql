-- Appointments after the complete_appointment requests.
WITH marked AS (
    SELECT *, EXISTS (FROM requests r WHERE lower(rtrim(kind)) = 'complete_appointment'
                                        AND r.appt_id = a.appt_id) AS hit
    FROM appointments a
)
SELECT appt_id, if(hit, 'completed', status) AS status, hit AS updated FROM marked
