-- The fate of each draft purchase order from before 2025-05-02.
SELECT po_id, supplier_id, coalesce(len(po_items), 0) AS line_count,
       if(line_count = 0, 'deleted', 'blocked') AS outcome
FROM purchase_orders
WHERE lower(rtrim(status)) = 'draft' AND order_date < TIMESTAMP '2025-05-02'
