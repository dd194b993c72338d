-- Spending per customer, weighted by each order's number of payments and unweighted.
SELECT customer_id, full_name, email,
       sum(len(payments))::BIGINT AS total_orders,
       sum(total_amount * len(payments)) AS total_spent,
       max(list_max([lower(rtrim(payment.status)) FOR payment IN payments])) AS payment_status,
       count(*) AS distinct_orders,
       sum(total_amount) AS distinct_spent
FROM sales_orders
JOIN people ON person_id = customer_id
WHERE len(payments) > 0
GROUP BY ALL
HAVING total_spent > 1000
