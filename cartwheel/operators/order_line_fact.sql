-- Order-line fact: lines grouped to (order, line, product) with order, product and segment.
WITH clean AS (
  SELECT DISTINCT * FROM shop_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), seg AS (
  SELECT order_id,
         CASE WHEN row_number() OVER w = 1 THEN 'Acquire'
              WHEN date_diff('day', lag(order_date) OVER w, order_date) <= 90 THEN 'Engage'
              ELSE 'Winback' END AS segment
  FROM clean WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id)
), l AS (
  SELECT order_id, order_line_id, product_id, sum(qty) AS units,
         sum(qty * net_price) AS line_revenue,
         sum(coalesce(gross_profit, qty * (net_price - unit_cogs))) AS line_gross_profit
  FROM order_lines GROUP BY 1, 2, 3
)
SELECT o.order_date AS date, l.order_id, l.order_line_id, l.product_id, p.product_name, p.category,
       s.segment, o.city, o.state, o.country, o.customer_id, CAST(l.units AS BIGINT) AS units,
       CAST(l.line_revenue AS DECIMAL(38,2)) AS line_revenue,
       CAST(l.line_gross_profit AS DECIMAL(38,2)) AS line_gross_profit
FROM l JOIN clean o USING (order_id)
LEFT JOIN seg s USING (order_id)
LEFT JOIN shop_products p USING (product_id)
