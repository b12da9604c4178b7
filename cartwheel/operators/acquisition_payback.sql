WITH o AS (
    SELECT DISTINCT order_id, customer_id, order_date, campaign_id, gross_profit FROM shop_orders
    WHERE customer_id IS NOT NULL AND order_date <= DATE '2025-09-30'
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS k FROM o),
won AS (
    SELECT customer_id, campaign_id, date_trunc('month', order_date)::DATE AS month FROM ranked
    WHERE k = 1 AND campaign_id IS NOT NULL
),
spent AS (
    SELECT campaign_id, date_trunc('month', date)::DATE AS month, coalesce(sum(spend_allocated), 0) AS spend
    FROM campaign_spend WHERE date <= DATE '2025-09-30' GROUP BY ALL
),
keys AS (SELECT campaign_id, month FROM won UNION SELECT campaign_id, month FROM spent),
m AS (SELECT campaign_id, month, coalesce(spend, 0) AS spend FROM keys LEFT JOIN spent USING (campaign_id, month)),
profit AS (
    SELECT w.campaign_id, w.month, w.customer_id, o.order_date, coalesce(o.gross_profit, 0) AS p
    FROM won w JOIN o ON o.customer_id = w.customer_id
),
reached AS (
    SELECT m.campaign_id, m.month, n
    FROM m JOIN profit p USING (campaign_id, month), range(0, 40) r(n)
    WHERE m.month + to_months(n::INT) <= DATE '2025-09-30' AND p.order_date < m.month + to_months(n::INT + 1)
    GROUP BY m.campaign_id, m.month, n, m.spend
    HAVING sum(p.p) >= m.spend
)
SELECT m.campaign_id, m.month, m.spend,
       (SELECT count(*) FROM won w WHERE w.campaign_id = m.campaign_id AND w.month = m.month) AS customers,
       coalesce((SELECT sum(p) FROM profit p WHERE p.campaign_id = m.campaign_id AND p.month = m.month), 0) AS gross_profit,
       (SELECT min(n) FROM reached r WHERE r.campaign_id = m.campaign_id AND r.month = m.month) AS payback_months
FROM m
