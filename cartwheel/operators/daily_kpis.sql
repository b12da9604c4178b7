-- Daily sessions, clean orders, buyers, header revenue and conversion.
WITH clean AS (
  SELECT DISTINCT * FROM shop_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), s AS (
  SELECT session_date AS date, count(DISTINCT session_id) AS sessions FROM web_sessions GROUP BY 1
), o AS (
  SELECT order_date AS date, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
         sum(revenue) AS revenue FROM clean GROUP BY 1
)
SELECT date, CAST(coalesce(sessions, 0) AS BIGINT) AS sessions, CAST(coalesce(orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(customers, 0) AS BIGINT) AS customers, CAST(coalesce(revenue, 0) AS DECIMAL(38,2)) AS revenue,
       CASE WHEN coalesce(sessions, 0) = 0 THEN NULL ELSE coalesce(orders, 0)::DOUBLE / sessions END AS conversion
FROM s FULL JOIN o USING (date)
