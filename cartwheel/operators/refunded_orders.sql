WITH o AS (
    SELECT DISTINCT order_id, customer_id, order_date, revenue FROM shop_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
r AS (SELECT DISTINCT * FROM order_refunds)
SELECT order_id, count(*) AS refunds, coalesce(sum(amount), 0) AS refunded,
       any_value(revenue) - coalesce(sum(amount), 0) AS net_revenue, min(refund_date) AS first_refund_date
FROM o JOIN r USING (order_id)
GROUP BY order_id
