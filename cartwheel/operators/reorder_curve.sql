WITH o AS (
    SELECT DISTINCT order_id, customer_id, order_date, revenue FROM shop_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
w AS (
    SELECT lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS next_date, order_date
    FROM o WHERE order_date <= DATE '2025-09-30'
),
d AS (
    SELECT date_diff('day', order_date, coalesce(next_date, DATE '2025-09-30')) AS day,
           count(next_date) AS returns, count(*) - count(next_date) AS still_open
    FROM w GROUP BY 1
),
a AS (SELECT *, sum(returns + still_open) OVER (ORDER BY day DESC) AS at_risk FROM d)
SELECT a.day, a.at_risk, a.returns, a.still_open, 1 - product(1 - b.returns / b.at_risk) AS returned_share
FROM a JOIN a b ON b.day <= a.day
GROUP BY ALL
