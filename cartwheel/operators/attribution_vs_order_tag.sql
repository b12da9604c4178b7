-- Stored campaign tag of each order against its last-touch campaign.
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
)
SELECT c.campaign_id, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE a.campaign_id = c.campaign_id) AS BIGINT) AS same_campaign,
       CAST(count(*) FILTER (WHERE a.campaign_id IS NOT NULL AND a.campaign_id IS DISTINCT FROM c.campaign_id) AS BIGINT) AS other_campaign,
       CAST(count(*) FILTER (WHERE a.campaign_id IS NULL) AS BIGINT) AS unattributed,
       (count(*) FILTER (WHERE a.campaign_id = c.campaign_id))::DOUBLE / count(*) AS agreement
FROM clean c JOIN att a USING (order_id) GROUP BY 1
