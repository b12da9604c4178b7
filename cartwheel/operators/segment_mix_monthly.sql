-- Monthly orders, buyers and header revenue per order segment, with each segment's order share.
WITH clean AS (
  SELECT DISTINCT * FROM shop_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), seg AS (
  SELECT order_id, order_date AS date, customer_id,
         CASE WHEN row_number() OVER w = 1 THEN 'Acquire'
              WHEN date_diff('day', lag(order_date) OVER w, order_date) <= 90 THEN 'Engage'
              ELSE 'Winback' END AS segment
  FROM clean WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id)
), m AS (
  SELECT date_trunc('month', c.order_date)::DATE AS month, s.segment, count(*) AS orders,
         count(DISTINCT c.customer_id) AS customers, coalesce(sum(c.revenue), 0) AS revenue
  FROM seg s JOIN clean c USING (order_id) GROUP BY 1, 2
)
SELECT month, segment, CAST(orders AS BIGINT) AS orders, CAST(customers AS BIGINT) AS customers,
       CAST(revenue AS DECIMAL(38,2)) AS revenue, orders::DOUBLE / sum(orders) OVER (PARTITION BY month) AS order_share
FROM m
