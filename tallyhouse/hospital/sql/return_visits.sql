-- Completed visits that the same patient followed with another within thirty days.
WITH completed AS (
    SELECT *, (lead(appt_date) OVER history)::DATE - appt_date::DATE AS days_between,
           appt_date < DATE '2025-06-01' AS is_over
    FROM appointments
    WHERE lower(rtrim(status)) = 'completed'
    WINDOW history AS (PARTITION BY patient_id ORDER BY appt_date, appt_id)
)
SELECT department, strftime(appt_date, '%Y-%m') AS month, count(*) AS visits,
       count(*) FILTER (is_over) AS followed_up,
       count(*) FILTER (is_over AND days_between <= 30) AS returned,
       (((20000 * returned + followed_up) // nullif(2 * followed_up, 0)) * 0.01)::DECIMAL(38, 2) AS returned_pct
FROM completed
GROUP BY 1, 2
