-- Placed purchase orders that are misvalued, misdelivered or overdue on 2025-07-01.
WITH placed AS (
    SELECT * REPLACE (lower(rtrim(status)) AS status),
           [coalesce(l.quantity::BIGINT, 0) - coalesce(l.received_qty, 0) FOR l IN po_items] AS gaps
    FROM purchase_orders
)
SELECT po_id, supplier_id, status, expected_date, total_value,
       coalesce(list_sum([l.quantity::BIGINT * l.unit_cost FOR l IN po_items]), 0) AS line_value,
       coalesce(list_sum([gap FOR gap IN gaps IF gap > 0]), 0)::BIGINT AS units_missing,
       coalesce(list_sum([-gap FOR gap IN gaps IF gap < 0]), 0)::BIGINT AS units_excess,
       if(status = 'sent' AND units_missing > 0 AND expected_date < DATE '2025-07-01',
          DATE '2025-07-01' - expected_date, 0)::INTEGER AS days_overdue
FROM placed
WHERE status IN ('sent', 'received')
  AND (total_value IS NULL OR total_value <> line_value OR days_overdue > 0
       OR (status = 'received' AND (units_missing > 0 OR units_excess > 0)))
