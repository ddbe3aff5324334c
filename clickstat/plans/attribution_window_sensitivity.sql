-- Attributed impressions and clicks per campaign for attribution bounds of 5 to 60 s.
WITH b(bound_s) AS (VALUES (5), (10), (15), (30), (60)),
p AS (
  SELECT i.campaign_id, i.impr_id, c.click_id, c.ts - i.ts AS d
  FROM impressions i
  JOIN ad_clicks c ON i.impr_id = c.impr_id AND c.ts BETWEEN i.ts AND i.ts + 60000
)
SELECT p.campaign_id, CAST(b.bound_s AS INTEGER) AS bound_s,
       count(DISTINCT p.impr_id) AS impressions, count(DISTINCT p.click_id) AS clicks
FROM p JOIN b ON p.d <= b.bound_s * 1000
GROUP BY 1, 2
