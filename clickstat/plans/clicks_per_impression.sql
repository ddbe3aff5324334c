-- Clicked impressions per campaign by their number of distinct attributed clicks.
WITH p AS (
  SELECT i.campaign_id, i.impr_id, count(DISTINCT c.click_id) AS n
  FROM impressions i
  JOIN ad_clicks c ON i.impr_id = c.impr_id AND c.ts BETWEEN i.ts AND i.ts + 15000
  GROUP BY 1, 2
)
SELECT campaign_id, n AS clicks_per_impression, count(*) AS impressions FROM p GROUP BY 1, 2
