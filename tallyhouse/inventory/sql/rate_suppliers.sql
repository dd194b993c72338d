-- Purchase orders after the last rate_supplier request of each supplier.
WITH latest AS (
    SELECT DISTINCT ON (supplier_id) supplier_id, seq, rating
    FROM requests
    WHERE lower(rtrim(kind)) = 'rate_supplier'
    ORDER BY seq DESC
)
SELECT po_id, supplier_id, if(seq IS NULL, supplier_rating, rating) AS supplier_rating,
       seq IS NOT NULL AS updated
FROM purchase_orders
LEFT JOIN latest USING (supplier_id)
