-- One row per visit (all columns but session_id, NULL-safe), lowest session_id kept.
SELECT min(session_id) AS session_id, customer_id, session_date, channel, source, medium, campaign_id
FROM web_sessions GROUP BY customer_id, session_date, channel, source, medium, campaign_id
