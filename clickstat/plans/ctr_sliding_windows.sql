-- Click-through rate per campaign over 5 minute windows starting every minute.
WITH p AS (
  SELECT i.campaign_id, i.impr_id, c.click_id, i.ts
  FROM impressions i
  JOIN ad_clicks c ON i.impr_id = c.impr_id AND c.ts BETWEEN i.ts AND i.ts + 15000
), w AS (
  SELECT p.*, (p.ts // 60000 - k) * 60000 AS s
  FROM p, (VALUES (0), (1), (2), (3), (4)) v(k)
)
SELECT campaign_id, epoch_ms(s) AS window_start, epoch_ms(s + 300000) AS window_end,
       count(DISTINCT impr_id) AS impressions, count(DISTINCT click_id) AS clicks,
       count(DISTINCT click_id)::DOUBLE / count(DISTINCT impr_id) AS ctr
FROM w GROUP BY 1, 2, 3
