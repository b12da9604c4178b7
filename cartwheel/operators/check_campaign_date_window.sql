-- Activity dated outside its campaign's start and end dates.
WITH s AS (
  SELECT c.campaign_id, count(DISTINCT w.session_id) AS n FROM shop_campaigns c JOIN web_sessions w USING (campaign_id)
  WHERE w.session_date < c.start_date OR w.session_date > c.end_date GROUP BY 1
), o AS (
  SELECT c.campaign_id, count(DISTINCT o.order_id) AS n FROM shop_campaigns c JOIN shop_orders o USING (campaign_id)
  WHERE o.order_date < c.start_date OR o.order_date > c.end_date GROUP BY 1
), p AS (
  SELECT c.campaign_id, count(*) AS n FROM shop_campaigns c JOIN campaign_spend p USING (campaign_id)
  WHERE p.date < c.start_date OR p.date > c.end_date GROUP BY 1
)
SELECT campaign_id, CAST(coalesce(s.n, 0) AS BIGINT) AS sessions_outside, CAST(coalesce(o.n, 0) AS BIGINT) AS orders_outside,
       CAST(coalesce(p.n, 0) AS BIGINT) AS spend_rows_outside
FROM s FULL JOIN o USING (campaign_id) FULL JOIN p USING (campaign_id)
