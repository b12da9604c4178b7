-- One line per (order, product): highest qty, then lowest remaining columns, NULL first.
SELECT order_id, order_line_id, product_id, qty, list_price, discount_rate, net_price, unit_cogs, gross_profit
FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id, product_id ORDER BY qty DESC,
    order_line_id ASC NULLS FIRST, list_price ASC NULLS FIRST, discount_rate ASC NULLS FIRST,
    net_price ASC NULLS FIRST, unit_cogs ASC NULLS FIRST, gross_profit ASC NULLS FIRST) AS rn
  FROM order_lines
) WHERE rn = 1
