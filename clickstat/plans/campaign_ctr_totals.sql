-- Whole-period totals per campaign as stored in impressions, joined to the campaign list.
WITH shown AS (
  SELECT campaign_id, count(DISTINCT impr_id) AS shown
  FROM impressions WHERE ts IS NOT NULL GROUP BY 1
), paired AS (
  SELECT i.campaign_id, count(DISTINCT i.impr_id) AS clicked, count(DISTINCT c.click_id) AS clicks
  FROM impressions i
  JOIN ad_clicks c ON i.impr_id = c.impr_id AND c.ts BETWEEN i.ts AND i.ts + 15000
  GROUP BY 1
)
SELECT s.campaign_id, k.campaign_name, k.status, k.campaign_id IS NOT NULL AS known,
       s.shown, coalesce(p.clicked, 0) AS clicked, coalesce(p.clicks, 0) AS clicks,
       CASE WHEN coalesce(p.clicked, 0) = 0 THEN NULL ELSE p.clicks::DOUBLE / p.clicked END AS ctr,
       CASE WHEN s.shown = 0 THEN NULL ELSE coalesce(p.clicks, 0)::DOUBLE / s.shown END AS ctr_all
FROM shown s
LEFT JOIN paired p ON s.campaign_id IS NOT DISTINCT FROM p.campaign_id
LEFT JOIN campaigns k ON s.campaign_id = k.campaign_id
