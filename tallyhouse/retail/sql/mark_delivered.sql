-- Orders after the mark_delivered requests.
WITH marked AS (
    SELECT *, EXISTS (FROM requests r
                      WHERE lower(rtrim(kind)) = 'mark_delivered' AND r.order_id = o.order_id) AS hit
    FROM sales_orders o
)
SELECT order_id, if(hit, 'delivered', status) AS status, hit AS updated FROM marked
