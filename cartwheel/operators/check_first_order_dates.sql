-- Stored first-order date against the earliest clean order.
WITH clean AS (SELECT DISTINCT * FROM shop_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT customer_id, min(order_date) AS computed FROM clean GROUP BY 1)
SELECT c.customer_id, c.first_order_date AS stored_first_order_date, f.computed AS computed_first_order_date,
       CAST(date_diff('day', c.first_order_date, f.computed) AS INTEGER) AS day_difference
FROM shop_customers c LEFT JOIN f USING (customer_id)
WHERE c.first_order_date IS DISTINCT FROM f.computed
