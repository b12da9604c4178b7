-- Year-to-date revenue and profit per category against the same span of 2024.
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
), t AS (
  SELECT category,
         coalesce(sum(line_revenue) FILTER (WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-09-30'), 0) AS revenue,
         coalesce(sum(line_revenue) FILTER (WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-09-30'), 0) AS prior_revenue,
         coalesce(sum(line_gross_profit) FILTER (WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-09-30'), 0) AS gross_profit,
         coalesce(sum(line_gross_profit) FILTER (WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-09-30'), 0) AS prior_gross_profit
  FROM fact WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-09-30' OR date BETWEEN DATE '2024-01-01' AND DATE '2024-09-30' GROUP BY category
)
SELECT category, CAST(revenue AS DECIMAL(38,2)) AS revenue, CAST(prior_revenue AS DECIMAL(38,2)) AS prior_revenue,
       CASE WHEN prior_revenue = 0 THEN NULL ELSE (revenue - prior_revenue)::DOUBLE / prior_revenue::DOUBLE END AS revenue_growth,
       CAST(gross_profit AS DECIMAL(38,2)) AS gross_profit, CAST(prior_gross_profit AS DECIMAL(38,2)) AS prior_gross_profit,
       CASE WHEN prior_gross_profit = 0 THEN NULL ELSE (gross_profit - prior_gross_profit)::DOUBLE / prior_gross_profit::DOUBLE END AS gross_profit_growth
FROM t
