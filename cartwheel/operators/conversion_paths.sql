WITH o AS (
    SELECT DISTINCT order_id, customer_id, order_date, revenue FROM shop_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
s AS (
    SELECT customer_id, session_date, lower(trim(channel, E' \t\n\r')) AS channel, min(session_id) AS session_id
    FROM web_sessions
    GROUP BY customer_id, session_date, web_sessions.channel, source, medium, campaign_id
),
linked AS (
    SELECT session_id, session_date, channel, arg_min(order_id, (order_date, order_id)) AS order_id
    FROM s JOIN o ON o.customer_id = s.customer_id AND order_date BETWEEN session_date AND session_date + 30
    WHERE channel <> ''
    GROUP BY ALL
),
marked AS (SELECT *, lag(channel) OVER (PARTITION BY order_id ORDER BY session_date, session_id) AS before FROM linked),
paths AS (
    SELECT order_id, string_agg(channel, ' > ' ORDER BY session_date, session_id) AS path
    FROM marked WHERE before IS DISTINCT FROM channel GROUP BY order_id
)
SELECT path, count(*) AS orders, sum(revenue) AS revenue
FROM o LEFT JOIN paths USING (order_id)
GROUP BY path
