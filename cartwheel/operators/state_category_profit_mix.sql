-- Year-to-date profit per state and category with its share of the state's profit.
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
  SELECT state, category, coalesce(sum(line_gross_profit), 0) AS gross_profit
  FROM fact WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-09-30' GROUP BY state, category
)
SELECT state, category, CAST(gross_profit AS DECIMAL(38,2)) AS gross_profit,
       CASE WHEN sum(gross_profit) OVER (PARTITION BY state) = 0 THEN NULL
            ELSE gross_profit::DOUBLE / (sum(gross_profit) OVER (PARTITION BY state))::DOUBLE END AS profit_share
FROM t
