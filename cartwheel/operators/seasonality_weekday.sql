-- Sessions, clean orders and conversion per ISO weekday.
WITH clean AS (
  SELECT DISTINCT * FROM shop_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), d AS (
  SELECT * FROM (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'), (5, 'Friday'),
                        (6, 'Saturday'), (7, 'Sunday')) v(day_of_week, day_name)
), s AS (
  SELECT isodow(session_date) AS day_of_week, count(DISTINCT session_id) AS n FROM web_sessions GROUP BY 1
), o AS (
  SELECT isodow(order_date) AS day_of_week, count(DISTINCT order_id) AS n FROM clean GROUP BY 1
)
SELECT CAST(d.day_of_week AS INTEGER) AS day_of_week, d.day_name, CAST(coalesce(s.n, 0) AS BIGINT) AS sessions,
       CAST(coalesce(o.n, 0) AS BIGINT) AS orders,
       CASE WHEN coalesce(s.n, 0) = 0 THEN NULL ELSE coalesce(o.n, 0)::DOUBLE / s.n END AS conversion
FROM d LEFT JOIN s USING (day_of_week) LEFT JOIN o USING (day_of_week)
