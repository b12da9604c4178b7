-- Win-back contact dates 60, 90, 120 and 150 days after each buyer's last order, from 2025-09-30 on.
WITH clean AS (
  SELECT DISTINCT * FROM shop_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), s AS (
  SELECT c.customer_id, count(DISTINCT o.order_id) AS n, max(o.order_date) AS last_order_date
  FROM shop_customers c JOIN clean o USING (customer_id) GROUP BY 1
), cs AS (
  SELECT customer_id, last_order_date,
         CASE WHEN n = 1 THEN 'acquire' WHEN date_diff('day', last_order_date, DATE '2025-09-30') <= 180 THEN 'engage'
              ELSE 'winback' END AS segment
  FROM s
)
SELECT customer_id, CAST(o.k AS INTEGER) AS offset_days, (last_order_date + o.k)::DATE AS contact_date, segment
FROM cs, (VALUES (60), (90), (120), (150)) o(k)
WHERE last_order_date + o.k >= DATE '2025-09-30'
