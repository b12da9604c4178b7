-- Month-to-date (September 2025) orders per segment against September 1-30, 2024.
WITH clean AS (
  SELECT DISTINCT * FROM shop_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), seg AS (
  SELECT order_id, order_date AS date,
         CASE WHEN row_number() OVER w = 1 THEN 'Acquire'
              WHEN date_diff('day', lag(order_date) OVER w, order_date) <= 90 THEN 'Engage'
              ELSE 'Winback' END AS segment
  FROM clean WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id)
), fact AS (
  SELECT o.order_date AS date, l.order_id, l.order_line_id, l.product_id, p.product_name, p.category, s.segment,
         o.city, o.state, o.country, o.customer_id, l.units, l.line_revenue, l.line_gross_profit
  FROM (SELECT order_id, order_line_id, product_id, sum(qty) AS units, sum(qty * net_price) AS line_revenue,
               sum(coalesce(gross_profit, qty * (net_price - unit_cogs))) AS line_gross_profit
        FROM order_lines GROUP BY 1, 2, 3) l
  JOIN clean o USING (order_id) LEFT JOIN seg s USING (order_id) LEFT JOIN shop_products p USING (product_id)
), labels AS (
  SELECT * FROM (VALUES ('Acquire'), ('Engage'), ('Winback')) v(segment)
), t AS (
  SELECT l.segment,
         count(s.order_id) FILTER (WHERE s.date BETWEEN DATE '2025-09-01' AND DATE '2025-09-30') AS orders,
         count(s.order_id) FILTER (WHERE s.date BETWEEN DATE '2024-09-01' AND DATE '2024-09-30') AS prior_orders
  FROM labels l LEFT JOIN seg s ON s.segment = l.segment GROUP BY l.segment
)
SELECT segment, CAST(orders AS BIGINT) AS orders, CAST(prior_orders AS BIGINT) AS prior_orders,
       CASE WHEN prior_orders = 0 THEN NULL ELSE (orders - prior_orders)::DOUBLE / prior_orders END AS orders_growth
FROM t
