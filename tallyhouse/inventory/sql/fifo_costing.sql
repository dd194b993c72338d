-- Each fulfilled line, costed at the lots that its units fall in.
WITH entries AS (
    SELECT po_id, order_date, unnest(po_items) AS line, generate_subscripts(po_items, 1) AS place
    FROM purchase_orders WHERE lower(rtrim(status)) IN ('sent', 'received')
), lots AS (
    SELECT product_id, coalesce(line.unit_cost, cost_price, 0) AS cost,
           sum(line.received_qty) OVER (PARTITION BY product_id ORDER BY order_date NULLS FIRST, po_id, place) AS upto,
           upto - line.received_qty AS after
    FROM entries JOIN products ON sku = line.sku WHERE line.received_qty > 0
), sales AS (
    SELECT item_id, product_id, quantity,
           sum(quantity) OVER (PARTITION BY product_id ORDER BY order_date NULLS FIRST, item_id) AS upto,
           upto - quantity AS after
    FROM order_items JOIN sales_orders USING (order_id) JOIN products USING (product_id)
    WHERE quantity > 0 AND lower(rtrim(status)) = 'fulfilled'
), drawn AS (
    SELECT item_id, cost, (least(s.upto, l.upto) - greatest(s.after, l.after))::BIGINT AS units
    FROM sales s JOIN lots l ON s.product_id = l.product_id AND l.after < s.upto AND s.after < l.upto
)
SELECT item_id, product_id, quantity, count(units) AS lot_count,
       coalesce(sum(units * cost), 0)::DECIMAL(38, 2) AS fifo_cost,
       (quantity - coalesce(sum(units), 0))::BIGINT AS uncovered_qty
FROM sales LEFT JOIN drawn USING (item_id)
GROUP BY item_id, product_id, quantity
