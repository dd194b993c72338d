-- Customers with both a savings account and an active loan.
WITH both_held AS (
    SELECT cust_id FROM accounts WHERE type_id = 1
    INTERSECT
    SELECT cust_id FROM loans WHERE lower(rtrim(status)) = 'active'
)
SELECT cust_id, full_name, email FROM both_held JOIN people ON person_id = cust_id
