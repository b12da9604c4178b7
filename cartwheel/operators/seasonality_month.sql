-- Sessions, clean orders and conversion per calendar month of year.
WITH clean AS (
  SELECT DISTINCT * FROM shop_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), d AS (
  SELECT i AS month FROM range(1, 13) t(i)
), s AS (
  SELECT month(session_date) AS month, count(DISTINCT session_id) AS n FROM web_sessions GROUP BY 1
), o AS (
  SELECT month(order_date) AS month, count(DISTINCT order_id) AS n FROM clean GROUP BY 1
)
SELECT CAST(d.month AS INTEGER) AS month, CAST(coalesce(s.n, 0) AS BIGINT) AS sessions, CAST(coalesce(o.n, 0) AS BIGINT) AS orders,
       CASE WHEN coalesce(s.n, 0) = 0 THEN NULL ELSE coalesce(o.n, 0)::DOUBLE / s.n END AS conversion
FROM d LEFT JOIN s USING (month) LEFT JOIN o USING (month)
