-- Duplicate and NULL declared keys per raw table.
WITH k AS (
  SELECT 'shop_customers' AS t, customer_id::VARCHAR AS k, customer_id IS NULL AS nul FROM shop_customers
  UNION ALL SELECT 'shop_products', product_id::VARCHAR, product_id IS NULL FROM shop_products
  UNION ALL SELECT 'shop_campaigns', campaign_id::VARCHAR, campaign_id IS NULL FROM shop_campaigns
  UNION ALL SELECT 'web_sessions', session_id::VARCHAR, session_id IS NULL FROM web_sessions
  UNION ALL SELECT 'shop_orders', order_id::VARCHAR, order_id IS NULL FROM shop_orders
  UNION ALL SELECT 'order_lines', order_id::VARCHAR || '|' || product_id::VARCHAR, order_id IS NULL OR product_id IS NULL FROM order_lines
  UNION ALL SELECT 'campaign_spend', date::VARCHAR || '|' || channel || '|' || campaign_id::VARCHAR,
                   date IS NULL OR channel IS NULL OR campaign_id IS NULL FROM campaign_spend
  UNION ALL SELECT 'channel_spend', date::VARCHAR || '|' || channel, date IS NULL OR channel IS NULL FROM channel_spend
), g AS (
  SELECT t, k, nul, count(*) AS n FROM k GROUP BY t, k, nul
)
SELECT t AS table_name, CAST(sum(n) AS BIGINT) AS checked,
       CAST(coalesce(sum(n) FILTER (WHERE nul), 0) AS BIGINT) AS null_keys,
       CAST(count(*) FILTER (WHERE NOT nul AND n > 1) AS BIGINT) AS duplicate_keys,
       CAST(coalesce(sum(n - 1) FILTER (WHERE NOT nul AND n > 1), 0) AS BIGINT) AS excess_rows
FROM g GROUP BY t
