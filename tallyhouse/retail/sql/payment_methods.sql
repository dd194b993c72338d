-- How payment attempts ended, per month and method.
WITH tried AS (
    SELECT strftime(order_date, '%Y-%m') AS month, lower(rtrim(payment.pay_method)) AS pay_method,
           lower(rtrim(payment.status)) AS ending, payment.amount
    FROM (SELECT order_date, unnest(payments) AS payment FROM sales_orders)
), counted AS (
    SELECT month, pay_method, count(*) AS attempts, count(*) FILTER (ending = 'completed') AS completed,
           count(*) FILTER (ending = 'failed') AS failed, count(*) FILTER (ending = 'refunded') AS refunded,
           coalesce(sum(amount) FILTER (ending = 'completed'), 0) AS collected,
           nullif(completed + failed + refunded, 0) AS ended
    FROM tried
    GROUP BY 1, 2
)
SELECT * EXCLUDE (ended), (((20000 * failed + ended) // (2 * ended)) * 0.01)::DECIMAL(38, 2) AS failed_pct
FROM counted
