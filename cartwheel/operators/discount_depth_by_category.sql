-- List-price revenue, net revenue and discount per month and product category.
WITH clean AS (
  SELECT DISTINCT * FROM shop_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), m AS (
  SELECT date_trunc('month', c.order_date)::DATE AS month, p.category,
         sum(l.qty * l.list_price) AS list_revenue, sum(l.qty * l.net_price) AS net_revenue
  FROM order_lines l JOIN clean c USING (order_id) LEFT JOIN shop_products p USING (product_id) GROUP BY 1, 2
)
SELECT month, category, CAST(list_revenue AS DECIMAL(38,2)) AS list_revenue, CAST(net_revenue AS DECIMAL(38,2)) AS net_revenue,
       CAST(list_revenue - net_revenue AS DECIMAL(38,2)) AS discount,
       CASE WHEN list_revenue = 0 THEN NULL ELSE (list_revenue - net_revenue)::DOUBLE / list_revenue::DOUBLE END AS discount_share
FROM m
