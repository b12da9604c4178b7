WITH o AS (
    SELECT DISTINCT order_id, customer_id, order_date, revenue FROM shop_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
b AS (SELECT DISTINCT order_id, product_id FROM order_lines JOIN o USING (order_id)),
p AS (SELECT product_id, count(*) AS n FROM b GROUP BY product_id),
t AS (SELECT count(DISTINCT order_id) AS total FROM b)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders,
       count(*) / any_value(total) AS support, count(*) * any_value(total)::DOUBLE / (any_value(pa.n) * any_value(pb.n)) AS lift
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
JOIN p pa ON pa.product_id = x.product_id JOIN p pb ON pb.product_id = y.product_id, t
GROUP BY x.product_id, y.product_id
