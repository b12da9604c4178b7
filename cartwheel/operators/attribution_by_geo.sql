-- Attributed header money per campaign, country and state with subtotals and a grand total.
WITH clean AS (
  SELECT DISTINCT * FROM shop_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), touch AS (
  SELECT c.order_id, c.customer_id, c.order_date, w.campaign_id, w.session_id, w.session_date AS touch_date,
         row_number() OVER (PARTITION BY c.order_id ORDER BY w.session_date DESC, w.session_id DESC) AS rn
  FROM clean c JOIN web_sessions w ON w.customer_id = c.customer_id AND w.campaign_id IS NOT NULL
   AND w.session_date BETWEEN c.order_date - INTERVAL 30 DAY AND c.order_date
), att AS (
  SELECT c.order_id, c.customer_id, c.order_date, t.campaign_id, t.session_id, t.touch_date,
         CAST(date_diff('day', t.touch_date, c.order_date) AS INTEGER) AS days_to_order
  FROM clean c LEFT JOIN touch t ON t.order_id = c.order_id AND t.rn = 1
), j AS (
  SELECT a.campaign_id, c.country, c.state, c.revenue, c.gross_profit FROM att a JOIN clean c USING (order_id)
)
SELECT CAST(CASE grouping(campaign_id, country, state) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
       campaign_id, country, state, CAST(count(*) AS BIGINT) AS orders,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2)) AS revenue,
       CAST(coalesce(sum(gross_profit), 0) AS DECIMAL(38,2)) AS gross_profit
FROM j GROUP BY ROLLUP (campaign_id, country, state)
