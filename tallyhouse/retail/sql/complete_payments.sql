-- Every payment after the complete_payment requests.
WITH entries AS (
    SELECT order_id, generate_subscripts(payments, 1) AS place, unnest(payments) AS payment
    FROM sales_orders
), marked AS (
    SELECT *, (lower(rtrim(payment.status)) = 'pending' AND order_id IN (
                  SELECT order_id FROM requests WHERE lower(rtrim(kind)) = 'complete_payment'
              )) IS TRUE AS hit
    FROM entries
)
SELECT order_id, place::INTEGER AS entry_no, payment.payment_id,
       if(hit, 'completed', payment.status) AS status,
       if(hit, TIMESTAMP '2025-07-01', payment.paid_at) AS paid_at, hit AS updated
FROM marked
