-- Uncancelled orders that disagree with their lines or completed payments.
WITH totals AS (
    SELECT order_id, total_amount,
           (SELECT coalesce(sum(quantity::BIGINT * unit_price), 0) FROM order_items i
            WHERE i.order_id = o.order_id) AS line_total,
           [p.amount FOR p IN payments IF lower(rtrim(p.status)) = 'completed'] AS completed
    FROM sales_orders o
    WHERE lower(rtrim(status)) IS DISTINCT FROM 'cancelled'
)
SELECT order_id, total_amount, line_total, coalesce(list_sum(completed), 0) AS paid_total,
       total_amount IS NULL OR total_amount <> line_total AS lines_differ,
       coalesce(len(completed), 0) > 0 AND (total_amount IS NULL OR total_amount <> paid_total)
           AS payments_differ
FROM totals
WHERE lines_differ OR payments_differ
