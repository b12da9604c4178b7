-- Orders lacking a customer or an order date.
SELECT DISTINCT order_id, customer_id IS NULL AS missing_customer, order_date IS NULL AS missing_date
FROM shop_orders WHERE customer_id IS NULL OR order_date IS NULL
