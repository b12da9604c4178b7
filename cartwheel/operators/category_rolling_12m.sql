-- Monthly category revenue for the twelve months to September 2025, zero-filled, with a trailing 12-month sum.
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
), cats AS (
  SELECT DISTINCT category FROM fact WHERE date <= DATE '2025-09-30'
), months AS (
  SELECT (DATE '2024-10-01' + to_months(i))::DATE AS month FROM range(0, 12) t(i)
), m AS (
  SELECT category, date_trunc('month', date)::DATE AS month, sum(line_revenue) AS revenue
  FROM fact WHERE date <= DATE '2025-09-30' GROUP BY 1, 2
)
SELECT c.category, mo.month,
       CAST(coalesce((SELECT sum(revenue) FROM m WHERE m.category IS NOT DISTINCT FROM c.category AND m.month = mo.month), 0) AS DECIMAL(38,2)) AS revenue,
       CAST(coalesce((SELECT sum(revenue) FROM m WHERE m.category IS NOT DISTINCT FROM c.category
                      AND m.month > (mo.month - INTERVAL 12 MONTH) AND m.month <= mo.month), 0) AS DECIMAL(38,2)) AS revenue_12m
FROM cats c, months mo
