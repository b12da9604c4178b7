-- Lifetime value and order timing per buying customer.
WITH clean AS (
  SELECT DISTINCT * FROM shop_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), l AS (
  SELECT order_id, sum(qty * net_price) AS line_revenue FROM order_lines GROUP BY 1
), c AS (
  SELECT customer_id, count(DISTINCT order_id) AS orders, sum(revenue) AS header_revenue,
         coalesce(sum(l.line_revenue), 0) AS line_revenue, coalesce(sum(gross_profit), 0) AS gross_profit,
         min(order_date) AS first_order_date, max(order_date) AS last_order_date
  FROM clean LEFT JOIN l USING (order_id) GROUP BY 1
)
SELECT customer_id, CAST(orders AS BIGINT) AS orders, CAST(header_revenue AS DECIMAL(38,2)) AS header_revenue,
       CAST(line_revenue AS DECIMAL(38,2)) AS line_revenue, CAST(gross_profit AS DECIMAL(38,2)) AS gross_profit,
       first_order_date, last_order_date, header_revenue::DOUBLE / orders AS avg_order_value,
       CASE WHEN orders > 1 THEN date_diff('day', first_order_date, last_order_date)::DOUBLE / (orders - 1) END AS avg_gap_days
FROM c
