-- Channel spend against header revenue, orders and Acquire orders per raw channel.
WITH clean AS (
  SELECT DISTINCT * FROM shop_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), seg AS (
  SELECT order_id, order_date AS date, customer_id,
         CASE WHEN row_number() OVER w = 1 THEN 'Acquire'
              WHEN date_diff('day', lag(order_date) OVER w, order_date) <= 90 THEN 'Engage'
              ELSE 'Winback' END AS segment
  FROM clean WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id)
), sp AS (
  SELECT channel, sum(spend) AS spend FROM channel_spend GROUP BY 1
), o AS (
  SELECT c.channel, count(*) AS orders, count(*) FILTER (WHERE s.segment = 'Acquire') AS new_customers,
         sum(c.revenue) AS revenue, sum(c.gross_profit) AS gross_profit
  FROM clean c LEFT JOIN seg s USING (order_id) GROUP BY 1
), j AS (
  SELECT coalesce(sp.channel, o.channel) AS channel, coalesce(sp.spend, 0) AS spend, coalesce(o.orders, 0) AS orders,
         coalesce(o.new_customers, 0) AS new_customers, coalesce(o.revenue, 0) AS revenue, coalesce(o.gross_profit, 0) AS gross_profit
  FROM sp FULL JOIN o ON sp.channel IS NOT DISTINCT FROM o.channel
)
SELECT channel, CAST(spend AS DECIMAL(38,2)) AS spend, CAST(orders AS BIGINT) AS orders, CAST(new_customers AS BIGINT) AS new_customers,
       CAST(revenue AS DECIMAL(38,2)) AS revenue, CAST(gross_profit AS DECIMAL(38,2)) AS gross_profit,
       CASE WHEN spend = 0 THEN NULL ELSE revenue::DOUBLE / spend::DOUBLE END AS roas,
       CASE WHEN spend = 0 THEN NULL ELSE gross_profit::DOUBLE / spend::DOUBLE END AS poas,
       CASE WHEN new_customers = 0 THEN NULL ELSE spend::DOUBLE / new_customers END AS cac,
       CASE WHEN orders = 0 THEN NULL ELSE spend::DOUBLE / orders END AS cost_per_order,
       CAST(gross_profit - spend AS DECIMAL(38,2)) AS margin_after_media
FROM j
