-- Each month's new customers, followed month by month.
WITH taken AS (
    SELECT customer_id, total_amount, date_trunc('month', order_date)::DATE AS month,
           min(month) OVER (PARTITION BY customer_id) AS first_month
    FROM sales_orders
    WHERE order_date < TIMESTAMP '2025-07-01' AND lower(rtrim(status)) <> 'cancelled'
      AND customer_id IN (SELECT person_id FROM people)
), calendar AS (
    SELECT first_month, count(DISTINCT customer_id) AS cohort_size,
           unnest(range(date_diff('month', first_month, DATE '2025-07-01')))::INTEGER AS months_since
    FROM taken GROUP BY first_month
), months AS (
    SELECT c.*, count(DISTINCT customer_id) AS active_customers, count(customer_id) AS order_count,
           coalesce(sum(total_amount), 0)::DECIMAL(38, 2) AS revenue
    FROM calendar c
    LEFT JOIN taken t ON t.first_month = c.first_month AND date_diff('month', t.first_month, month) = months_since
    GROUP BY ALL
)
SELECT strftime(first_month, '%Y-%m') AS cohort, months_since, cohort_size, active_customers, order_count, revenue,
       (((20000 * active_customers + cohort_size) // (2 * cohort_size)) * 0.01)::DECIMAL(5, 2) AS retention_pct,
       sum(revenue) OVER (PARTITION BY first_month ORDER BY months_since) AS cumulative_revenue
FROM months
