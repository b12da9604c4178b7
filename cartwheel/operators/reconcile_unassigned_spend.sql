-- Channel spend against spend allocated to campaigns on the same day and channel.
WITH a AS (SELECT date, channel, sum(spend_allocated) AS alloc FROM campaign_spend GROUP BY 1, 2)
SELECT c.date, c.channel, CAST(c.spend AS DECIMAL(38,2)) AS spend,
       CAST(coalesce(a.alloc, 0) AS DECIMAL(38,2)) AS spend_allocated,
       CAST(c.spend - coalesce(a.alloc, 0) AS DECIMAL(38,2)) AS spend_unassigned
FROM channel_spend c LEFT JOIN a ON a.date = c.date AND a.channel = c.channel
