-- Orders whose header revenue differs from the sum of their line revenue.
WITH o AS (SELECT DISTINCT order_id, revenue FROM shop_orders),
l AS (SELECT order_id, sum(qty * net_price) AS line_revenue FROM order_lines GROUP BY 1)
SELECT o.order_id, o.revenue AS header_revenue, CAST(l.line_revenue AS DECIMAL(38,2)) AS line_revenue
FROM o LEFT JOIN l USING (order_id)
WHERE o.revenue IS DISTINCT FROM l.line_revenue
