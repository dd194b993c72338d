-- The first three places by spending, with ties.
SELECT customer_id, full_name, sum(total_amount) AS total_spent,
       rank() OVER (ORDER BY sum(total_amount) DESC NULLS LAST) AS rnk
FROM sales_orders
JOIN people ON person_id = customer_id
WHERE lower(rtrim(status)) <> 'cancelled'
GROUP BY customer_id, full_name
QUALIFY rnk <= 3
