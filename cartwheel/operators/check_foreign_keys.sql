-- Orphan references per declared foreign key, plus orders without lines.
WITH r AS (
  SELECT 'web_sessions.customer_id -> shop_customers' AS rule, count(*) AS checked,
         count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM shop_customers)) AS violations
  FROM web_sessions WHERE customer_id IS NOT NULL
  UNION ALL
  SELECT 'web_sessions.campaign_id -> shop_campaigns', count(*),
         count(*) FILTER (WHERE campaign_id NOT IN (SELECT campaign_id FROM shop_campaigns))
  FROM web_sessions WHERE campaign_id IS NOT NULL
  UNION ALL
  SELECT 'shop_orders.customer_id -> shop_customers', count(*),
         count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM shop_customers))
  FROM shop_orders WHERE customer_id IS NOT NULL
  UNION ALL
  SELECT 'shop_orders.session_id -> web_sessions', count(*),
         count(*) FILTER (WHERE session_id NOT IN (SELECT session_id FROM web_sessions))
  FROM shop_orders WHERE session_id IS NOT NULL
  UNION ALL
  SELECT 'shop_orders.campaign_id -> shop_campaigns', count(*),
         count(*) FILTER (WHERE campaign_id NOT IN (SELECT campaign_id FROM shop_campaigns))
  FROM shop_orders WHERE campaign_id IS NOT NULL
  UNION ALL
  SELECT 'order_lines.order_id -> shop_orders', count(*),
         count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM shop_orders))
  FROM order_lines WHERE order_id IS NOT NULL
  UNION ALL
  SELECT 'order_lines.product_id -> shop_products', count(*),
         count(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM shop_products))
  FROM order_lines WHERE product_id IS NOT NULL
  UNION ALL
  SELECT 'campaign_spend.campaign_id -> shop_campaigns', count(*),
         count(*) FILTER (WHERE campaign_id NOT IN (SELECT campaign_id FROM shop_campaigns))
  FROM campaign_spend WHERE campaign_id IS NOT NULL
  UNION ALL
  SELECT 'shop_orders without order_lines', count(DISTINCT order_id),
         count(DISTINCT order_id) FILTER (WHERE order_id NOT IN (SELECT order_id FROM order_lines))
  FROM shop_orders
)
SELECT rule, CAST(checked AS BIGINT) AS checked, CAST(violations AS BIGINT) AS violations FROM r
