-- Per campaign over all days of daily campaign performance: sums, then efficiency ratios.
SELECT campaign_id, max(campaign_name) AS campaign_name, CAST(sum(spend) AS DECIMAL(38,2)) AS spend,
       CAST(sum(orders) AS BIGINT) AS orders, CAST(sum(new_customers) AS BIGINT) AS new_customers,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, CAST(sum(gross_profit) AS DECIMAL(38,2)) AS gross_profit,
       CASE WHEN sum(spend) = 0 THEN NULL ELSE sum(revenue)::DOUBLE / sum(spend)::DOUBLE END AS roas,
       CASE WHEN sum(spend) = 0 THEN NULL ELSE sum(gross_profit)::DOUBLE / sum(spend)::DOUBLE END AS poas,
       CASE WHEN sum(new_customers) = 0 THEN NULL ELSE sum(spend)::DOUBLE / sum(new_customers) END AS cac,
       CASE WHEN sum(orders) = 0 THEN NULL ELSE sum(spend)::DOUBLE / sum(orders) END AS cost_per_order,
       CAST(sum(gross_profit) - sum(spend) AS DECIMAL(38,2)) AS margin_after_media
FROM (
  WITH clean AS (
    SELECT DISTINCT * FROM shop_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
  ), seg AS (
    SELECT order_id,
           CASE WHEN row_number() OVER w = 1 THEN 'Acquire'
                WHEN date_diff('day', lag(order_date) OVER w, order_date) <= 90 THEN 'Engage'
                ELSE 'Winback' END AS segment
    FROM clean WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id)
  ), sp AS (
    SELECT date, campaign_id, min(channel) AS channel, sum(spend_allocated) AS spend
    FROM campaign_spend GROUP BY 1, 2
  ), se AS (
    SELECT session_date AS date, campaign_id, count(DISTINCT session_id) AS sessions
    FROM web_sessions WHERE campaign_id IS NOT NULL GROUP BY 1, 2
  ), tot AS (
    SELECT order_id, sum(qty * net_price) AS revenue,
           sum(coalesce(gross_profit, qty * (net_price - unit_cogs))) AS gross_profit
    FROM order_lines GROUP BY 1
  ), o AS (
    SELECT c.order_date AS date, c.campaign_id, c.order_id, c.customer_id, s.segment, t.revenue, t.gross_profit
    FROM clean c JOIN seg s USING (order_id) LEFT JOIN tot t USING (order_id)
    WHERE c.campaign_id IS NOT NULL
  ), od AS (
    SELECT date, campaign_id, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
           count(*) FILTER (WHERE segment = 'Acquire') AS new_customers,
           sum(revenue) AS revenue, sum(gross_profit) AS gross_profit,
           count(DISTINCT customer_id) FILTER (WHERE segment = 'Acquire') AS a,
           count(DISTINCT customer_id) FILTER (WHERE segment = 'Engage') AS e,
           count(DISTINCT customer_id) FILTER (WHERE segment = 'Winback') AS w
    FROM o GROUP BY 1, 2
  ), k AS (
    SELECT date, campaign_id FROM sp UNION SELECT date, campaign_id FROM se UNION SELECT date, campaign_id FROM od
  ), camp_ch AS (
    SELECT campaign_id, min(channel) AS channel FROM campaign_spend GROUP BY 1
  ), j AS (
    SELECT k.date, k.campaign_id, c.campaign_name,
           coalesce(nullif(coalesce(sp.channel, cc.channel), ''),
                    nullif(regexp_extract(c.campaign_name, '\(([^)]+)\)$', 1), '')) AS raw_channel,
           coalesce(sp.spend, 0) AS spend, coalesce(se.sessions, 0) AS sessions,
           coalesce(od.orders, 0) AS orders, coalesce(od.customers, 0) AS customers,
           coalesce(od.new_customers, 0) AS new_customers, coalesce(od.revenue, 0) AS revenue,
           coalesce(od.gross_profit, 0) AS gross_profit,
           coalesce(od.a, 0) AS a, coalesce(od.e, 0) AS e, coalesce(od.w, 0) AS w
    FROM k LEFT JOIN sp USING (date, campaign_id) LEFT JOIN se USING (date, campaign_id)
    LEFT JOIN od USING (date, campaign_id) LEFT JOIN camp_ch cc USING (campaign_id)
    LEFT JOIN shop_campaigns c USING (campaign_id)
  )
  SELECT date, campaign_id, campaign_name,
         CASE WHEN raw_channel IS NULL THEN NULL ELSE
           array_to_string(list_transform(
             regexp_split_to_array(lower(replace(raw_channel, '_', ' ')), ' '),
             lambda x: upper(substr(x, 1, 1)) || substr(x, 2)), ' ') END AS channel,
         CAST(spend AS DECIMAL(38,2)) AS spend, CAST(sessions AS BIGINT) AS sessions,
         CAST(orders AS BIGINT) AS orders, CAST(customers AS BIGINT) AS customers,
         CAST(new_customers AS BIGINT) AS new_customers, CAST(revenue AS DECIMAL(38,2)) AS revenue,
         CAST(gross_profit AS DECIMAL(38,2)) AS gross_profit,
         CAST(a AS BIGINT) AS seg_acquire_customers, CAST(e AS BIGINT) AS seg_engage_customers,
         CAST(w AS BIGINT) AS seg_winback_customers
  FROM j
) perf
GROUP BY campaign_id
