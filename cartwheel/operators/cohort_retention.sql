-- Share of each first-order-month cohort ordering in each later month.
WITH clean AS (
  SELECT DISTINCT * FROM shop_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), a AS (
  SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month FROM clean
), c AS (
  SELECT customer_id, min(month) AS cohort_month FROM a GROUP BY 1
), sizes AS (
  SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1
), last AS (
  SELECT max(month) AS last_month FROM a
), grid AS (
  SELECT s.cohort_month, s.cohort_size, o.i AS month_offset
  FROM sizes s, last l, range(0, 1000) o(i)
  WHERE o.i <= date_diff('month', s.cohort_month, l.last_month)
), act AS (
  SELECT c.cohort_month, date_diff('month', c.cohort_month, a.month) AS month_offset, count(*) AS n
  FROM a JOIN c USING (customer_id) GROUP BY 1, 2
)
SELECT g.cohort_month, CAST(g.month_offset AS INTEGER) AS month_offset, CAST(g.cohort_size AS BIGINT) AS cohort_size,
       CAST(coalesce(act.n, 0) AS BIGINT) AS active_customers, coalesce(act.n, 0)::DOUBLE / g.cohort_size AS retention
FROM grid g LEFT JOIN act USING (cohort_month, month_offset)
