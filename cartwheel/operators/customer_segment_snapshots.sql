-- Customer segment counts at every month end, from the orders dated on or before it.
WITH clean AS (
  SELECT DISTINCT * FROM shop_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), known AS (
  SELECT c.* FROM clean c WHERE customer_id IN (SELECT customer_id FROM shop_customers)
), ends AS (
  SELECT last_day((SELECT date_trunc('month', min(order_date)) FROM clean) + to_months(i))::DATE AS e
  FROM range(0, 1000) t(i)
  WHERE (SELECT date_trunc('month', min(order_date)) FROM clean) + to_months(i) <= DATE '2025-09-30'
), stats AS (
  SELECT e.e, k.customer_id, count(DISTINCT k.order_id) AS n, date_diff('day', max(k.order_date), e.e) AS d
  FROM ends e JOIN known k ON k.order_date <= e.e GROUP BY 1, 2
)
SELECT e AS snapshot_date,
       CASE WHEN n = 1 THEN 'acquire' WHEN d <= 180 THEN 'engage' ELSE 'winback' END AS segment,
       CASE WHEN d <= 60 THEN '0-60' WHEN d <= 180 THEN '61-180' ELSE '180+' END AS recency_bucket,
       CAST(count(*) AS BIGINT) AS customers
FROM stats GROUP BY 1, 2, 3
