-- Attributed orders and header money per campaign and order segment.
WITH clean AS (
  SELECT DISTINCT * FROM shop_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), seg AS (
  SELECT order_id, order_date AS date, customer_id,
         CASE WHEN row_number() OVER w = 1 THEN 'Acquire'
              WHEN date_diff('day', lag(order_date) OVER w, order_date) <= 90 THEN 'Engage'
              ELSE 'Winback' END AS segment
  FROM clean WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id)
), touch AS (
  SELECT c.order_id, c.customer_id, c.order_date, w.campaign_id, w.session_id, w.session_date AS touch_date,
         row_number() OVER (PARTITION BY c.order_id ORDER BY w.session_date DESC, w.session_id DESC) AS rn
  FROM clean c JOIN web_sessions w ON w.customer_id = c.customer_id AND w.campaign_id IS NOT NULL
   AND w.session_date BETWEEN c.order_date - INTERVAL 30 DAY AND c.order_date
), att AS (
  SELECT c.order_id, c.customer_id, c.order_date, t.campaign_id, t.session_id, t.touch_date,
         CAST(date_diff('day', t.touch_date, c.order_date) AS INTEGER) AS days_to_order
  FROM clean c LEFT JOIN touch t ON t.order_id = c.order_id AND t.rn = 1
)
SELECT a.campaign_id, s.segment, CAST(count(*) AS BIGINT) AS orders,
       CAST(coalesce(sum(c.revenue), 0) AS DECIMAL(38,2)) AS revenue,
       CAST(coalesce(sum(c.gross_profit), 0) AS DECIMAL(38,2)) AS gross_profit
FROM att a JOIN seg s USING (order_id) JOIN clean c USING (order_id) GROUP BY 1, 2
