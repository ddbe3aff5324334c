-- Whole-period totals per campaign status; impressions of unlisted campaigns form the group with known false.
WITH listed AS (
  SELECT campaign_id AS listed_id, status FROM campaigns
), shown AS (
  SELECT k.listed_id IS NOT NULL AS known, k.status,
         count(DISTINCT i.campaign_id) AS campaigns, count(DISTINCT i.impr_id) AS shown
  FROM impressions i LEFT JOIN listed k ON i.campaign_id = k.listed_id
  WHERE i.ts IS NOT NULL
  GROUP BY 1, 2
), paired AS (
  SELECT k.listed_id IS NOT NULL AS known, k.status,
         count(DISTINCT i.impr_id) AS clicked, count(DISTINCT c.click_id) AS clicks
  FROM impressions i
  JOIN ad_clicks c ON i.impr_id = c.impr_id AND c.ts BETWEEN i.ts AND i.ts + 15000
  LEFT JOIN listed k ON i.campaign_id = k.listed_id
  GROUP BY 1, 2
)
SELECT s.known, s.status, s.campaigns, s.shown,
       coalesce(p.clicked, 0) AS clicked, coalesce(p.clicks, 0) AS clicks,
       CASE WHEN coalesce(p.clicked, 0) = 0 THEN NULL ELSE p.clicks::DOUBLE / p.clicked END AS ctr,
       CASE WHEN s.shown = 0 THEN NULL ELSE coalesce(p.clicks, 0)::DOUBLE / s.shown END AS ctr_all
FROM shown s
LEFT JOIN paired p ON s.known = p.known AND s.status IS NOT DISTINCT FROM p.status
