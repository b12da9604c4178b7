-- Count, median, 75th percentile and mean of days between consecutive orders of a customer.
WITH clean AS (
  SELECT DISTINCT * FROM shop_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), g AS (
  SELECT date_diff('day', lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id), order_date) AS gap
  FROM clean
)
SELECT CAST(count(gap) AS BIGINT) AS gaps, quantile_cont(gap, 0.5)::DOUBLE AS median_days,
       quantile_cont(gap, 0.75)::DOUBLE AS p75_days, avg(gap)::DOUBLE AS mean_days
FROM g WHERE gap IS NOT NULL
