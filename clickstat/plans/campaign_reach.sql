-- Distinct users shown an ad and distinct clicking users, per campaign and UTC day.
WITH shown AS (
  SELECT campaign_id, CAST(epoch_ms(ts) AS DATE) AS day, count(DISTINCT user_id) AS users
  FROM impressions WHERE ts IS NOT NULL GROUP BY 1, 2
), clicking AS (
  SELECT i.campaign_id, CAST(epoch_ms(i.ts) AS DATE) AS day, count(DISTINCT c.user_id) AS clicking_users
  FROM impressions i
  JOIN ad_clicks c ON i.impr_id = c.impr_id AND c.ts BETWEEN i.ts AND i.ts + 15000
  GROUP BY 1, 2
)
SELECT s.campaign_id, s.day, s.users, coalesce(k.clicking_users, 0) AS clicking_users
FROM shown s LEFT JOIN clicking k ON s.campaign_id IS NOT DISTINCT FROM k.campaign_id AND s.day = k.day
