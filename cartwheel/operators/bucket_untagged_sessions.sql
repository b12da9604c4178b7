-- Untagged sessions bucketed Organic or Direct by their medium.
SELECT DISTINCT session_id, session_date,
       CASE WHEN lower(trim(medium)) = 'organic' THEN 'Organic' ELSE 'Direct' END AS bucket
FROM web_sessions WHERE campaign_id IS NULL
