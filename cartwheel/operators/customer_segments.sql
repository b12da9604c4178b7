-- Customer lifecycle segment and recency bucket as of 2025-09-30.
WITH clean AS (
  SELECT DISTINCT * FROM shop_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), stats AS (
  SELECT customer_id, count(DISTINCT order_id) AS order_count, max(order_date) AS last_order_date
  FROM clean GROUP BY customer_id
), j AS (
  SELECT c.customer_id, c.first_order_date, s.order_count, s.last_order_date,
         CAST(date_diff('day', s.last_order_date, DATE '2025-09-30') AS INTEGER) AS d
  FROM shop_customers c JOIN stats s USING (customer_id)
)
SELECT customer_id, first_order_date, order_count, last_order_date, d AS days_since_last_order,
       CASE WHEN order_count = 1 THEN 'acquire' WHEN d <= 180 THEN 'engage' ELSE 'winback' END AS segment,
       CASE WHEN d <= 60 THEN '0-60' WHEN d <= 180 THEN '61-180' ELSE '180+' END AS recency_bucket
FROM j
