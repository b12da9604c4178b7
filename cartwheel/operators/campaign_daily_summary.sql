-- Daily campaign summary from spend, tagged sessions and header revenue of all clean orders.
WITH clean AS (
  SELECT DISTINCT * FROM shop_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), parts AS (
  SELECT date, campaign_id, min(channel) AS channel, sum(spend_allocated) AS spend,
         0 AS sessions, 0 AS orders, 0 AS customers, 0 AS new_customers, 0 AS revenue, 0 AS gross_profit
  FROM campaign_spend GROUP BY 1, 2
  UNION ALL
  SELECT session_date, campaign_id, NULL, 0, count(DISTINCT session_id), 0, 0, 0, 0, 0
  FROM web_sessions WHERE campaign_id IS NOT NULL GROUP BY 1, 2
  UNION ALL
  SELECT order_date, campaign_id, NULL, 0, 0, count(DISTINCT order_id), count(DISTINCT customer_id),
         count(DISTINCT CASE WHEN order_date = first_order_date AND campaign_id IS NOT NULL THEN customer_id END),
         sum(revenue), sum(gross_profit)
  FROM clean GROUP BY 1, 2
), d AS (
  SELECT date, campaign_id, min(channel) AS channel, sum(spend) AS spend, sum(sessions) AS sessions,
         sum(orders) AS orders, sum(customers) AS customers, sum(new_customers) AS new_customers,
         sum(revenue) AS revenue, sum(gross_profit) AS gross_profit
  FROM parts GROUP BY 1, 2
)
SELECT d.date, d.campaign_id, c.campaign_name, d.channel,
       CAST(d.spend AS DECIMAL(38,2)) AS spend, CAST(d.sessions AS BIGINT) AS sessions,
       CAST(d.orders AS BIGINT) AS orders, CAST(d.customers AS BIGINT) AS customers,
       CAST(d.new_customers AS BIGINT) AS new_customers,
       CAST(d.revenue AS DECIMAL(38,2)) AS revenue, CAST(d.gross_profit AS DECIMAL(38,2)) AS gross_profit
FROM d LEFT JOIN shop_campaigns c USING (campaign_id)
