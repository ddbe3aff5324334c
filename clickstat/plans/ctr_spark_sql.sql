-- Click-through rate per campaign and 30 s window, in Spark SQL over the registered
-- views impressions and ad_clicks: clicks attributed within 15 s of the impression,
-- distinct ids among the pairs, only groups with a pair.
SELECT i.campaign_id,
       window.start AS window_start,
       window.end AS window_end,
       count(DISTINCT i.impr_id) AS impressions,
       count(DISTINCT c.click_id) AS clicks,
       try_divide(CAST(count(DISTINCT c.click_id) AS DOUBLE), CAST(count(DISTINCT i.impr_id) AS DOUBLE)) AS ctr
FROM impressions i
JOIN ad_clicks c
  ON i.impr_id = c.impr_id
 AND timestamp_millis(c.ts) BETWEEN timestamp_millis(i.ts) AND timestamp_millis(i.ts) + INTERVAL 15 SECONDS
GROUP BY i.campaign_id, window(timestamp_millis(i.ts), '30 seconds')
