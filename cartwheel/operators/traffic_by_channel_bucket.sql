-- Daily sessions and known visitors per traffic bucket.
WITH s AS (
  SELECT DISTINCT session_id, session_date, customer_id,
         CASE WHEN campaign_id IS NOT NULL THEN 'Campaign'
              WHEN lower(trim(medium)) = 'organic' THEN 'Organic' ELSE 'Direct' END AS bucket
  FROM web_sessions
), b AS (
  SELECT session_date AS date, bucket, count(*) AS sessions, count(DISTINCT customer_id) AS customers FROM s GROUP BY 1, 2
)
SELECT date, bucket, CAST(sessions AS BIGINT) AS sessions, CAST(customers AS BIGINT) AS customers,
       sessions::DOUBLE / sum(sessions) OVER (PARTITION BY date) AS share
FROM b
