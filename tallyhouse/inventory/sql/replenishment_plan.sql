-- What to buy of each low product, and its latest supplier.
WITH lines AS (
    SELECT po_id, supplier_id, order_date, lower(rtrim(status)) AS status,
           unnest(po_items, recursive := true)
    FROM purchase_orders
)
SELECT product_id,
       coalesce(sum(greatest(coalesce(quantity::BIGINT, 0) - coalesce(received_qty, 0), 0))
                FILTER (status = 'sent'), 0)::BIGINT AS on_order,
       greatest(3 * reorder_level::BIGINT - on_order, 0) AS order_qty,
       (order_qty * cost_price)::DECIMAL(38, 2) AS order_cost,
       last(supplier_id ORDER BY order_date NULLS FIRST, po_id) FILTER (status = 'received')
           AS supplier_id
FROM products
LEFT JOIN lines USING (sku)
WHERE stock_qty <= reorder_level
GROUP BY product_id, reorder_level, cost_price
