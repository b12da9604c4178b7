-- Revenue share over customer share per customer home region and state.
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
), c AS (
  SELECT region, state, count(*) AS customers FROM shop_customers GROUP BY region, state
), r AS (
  SELECT c.region, c.state, sum(f.line_revenue) AS revenue
  FROM fact f JOIN shop_customers c USING (customer_id) GROUP BY c.region, c.state
), j AS (
  SELECT c.region, c.state, c.customers, coalesce(r.revenue, 0) AS revenue
  FROM c LEFT JOIN r ON c.region IS NOT DISTINCT FROM r.region AND c.state IS NOT DISTINCT FROM r.state
), s AS (
  SELECT *, customers::DOUBLE / sum(customers) OVER () AS customer_share,
         CASE WHEN sum(revenue) OVER () = 0 THEN NULL ELSE revenue::DOUBLE / (sum(revenue) OVER ())::DOUBLE END AS revenue_share
  FROM j
)
SELECT region, state, CAST(customers AS BIGINT) AS customers, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       customer_share, revenue_share,
       CASE WHEN customer_share = 0 THEN NULL ELSE revenue_share / customer_share END AS revenue_index
FROM s
