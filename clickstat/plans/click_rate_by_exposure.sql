WITH shown AS (
  SELECT DISTINCT impr_id, user_id, campaign_id, ts FROM impressions
  WHERE impr_id IS NOT NULL AND user_id IS NOT NULL AND campaign_id IS NOT NULL AND ts IS NOT NULL
), numbered AS (
  SELECT row_number() OVER (PARTITION BY user_id, campaign_id ORDER BY ts, impr_id) AS exposure,
         EXISTS (SELECT 1 FROM ad_clicks c WHERE c.impr_id = s.impr_id AND c.ts BETWEEN s.ts AND s.ts + 15000) AS clicked
  FROM shown s
)
SELECT exposure, count(*) AS shown, count(*) FILTER (clicked) AS clicked, count(*) FILTER (clicked) / count(*) AS click_rate
FROM numbered GROUP BY exposure
