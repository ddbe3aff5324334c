-- Attributed clicks over all impressions shown, per campaign and 30 s window.
WITH shown AS (
  SELECT campaign_id, ts // 30000 * 30000 AS w, count(DISTINCT impr_id) AS impressions
  FROM impressions WHERE ts IS NOT NULL GROUP BY 1, 2
), clicked AS (
  SELECT i.campaign_id, i.ts // 30000 * 30000 AS w, count(DISTINCT c.click_id) AS clicks
  FROM impressions i
  JOIN ad_clicks c ON i.impr_id = c.impr_id AND c.ts BETWEEN i.ts AND i.ts + 15000
  GROUP BY 1, 2
)
SELECT s.campaign_id, epoch_ms(s.w) AS window_start, epoch_ms(s.w + 30000) AS window_end,
       s.impressions, coalesce(k.clicks, 0) AS clicks,
       CASE WHEN s.impressions = 0 THEN NULL ELSE coalesce(k.clicks, 0)::DOUBLE / s.impressions END AS ctr
FROM shown s LEFT JOIN clicked k ON s.campaign_id IS NOT DISTINCT FROM k.campaign_id AND s.w = k.w
