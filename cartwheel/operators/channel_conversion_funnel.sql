-- Monthly sessions, converting sessions and orders per session channel.
WITH clean AS (
  SELECT DISTINCT * FROM shop_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), s AS (
  SELECT DISTINCT session_id, date_trunc('month', session_date)::DATE AS month, channel FROM web_sessions
), o AS (
  SELECT session_id, count(*) AS n FROM clean WHERE session_id IS NOT NULL GROUP BY 1
), m AS (
  SELECT month, channel, count(*) AS sessions, count(o.n) AS converting_sessions, coalesce(sum(o.n), 0) AS orders
  FROM s LEFT JOIN o USING (session_id) GROUP BY 1, 2
)
SELECT month, channel, CAST(sessions AS BIGINT) AS sessions, CAST(converting_sessions AS BIGINT) AS converting_sessions,
       CAST(orders AS BIGINT) AS orders, converting_sessions::DOUBLE / sessions AS conversion
FROM m
