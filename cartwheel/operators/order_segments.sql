-- Order segments: each clean order tagged by the gap to the customer's previous order.
WITH clean AS (
  SELECT DISTINCT * FROM shop_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), ranked AS (
  SELECT order_id, order_date,
         row_number() OVER w AS rn,
         lag(order_date) OVER w AS prev_date
  FROM clean
  WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id)
)
SELECT order_date AS date, order_id,
       CASE WHEN rn = 1 THEN 'Acquire'
            WHEN date_diff('day', prev_date, order_date) <= 90 THEN 'Engage'
            ELSE 'Winback' END AS segment
FROM ranked
