-- Every clean order with a recomputed campaign-acquired-customer flag.
SELECT DISTINCT order_id, order_date AS dt, campaign_id, customer_id, revenue, gross_profit,
       (order_date = first_order_date) AND (campaign_id IS NOT NULL) AS is_new_customer
FROM shop_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
