-- Ordered and received units per supplier.
WITH lines AS (
    SELECT *, unnest(po_items) AS line
    FROM purchase_orders
    WHERE lower(rtrim(status)) IN ('sent', 'received')
), totals AS (
    SELECT supplier_id, supplier_name, supplier_city, supplier_rating, count(*) AS total_orders,
           count(DISTINCT po_id) AS distinct_orders,
           sum(line.quantity) AS d, sum(line.received_qty) AS n
    FROM lines
    GROUP BY ALL
)
SELECT * EXCLUDE (d, n), d::BIGINT AS ordered_qty, n::BIGINT AS received_qty,
       (sign(n) * sign(d) * ((20000 * abs(n) + abs(d)) // (2 * abs(d))) * 0.01)::DECIMAL(38, 2)
           AS fulfillment_pct
FROM totals
WHERE d <> 0 AND n IS NOT NULL
