-- Share of attributed clicks per campaign whose user differs from the impression's user.
WITH p AS (
  SELECT i.campaign_id, c.click_id, i.user_id AS iu, c.user_id AS cu
  FROM impressions i
  JOIN ad_clicks c ON i.impr_id = c.impr_id AND c.ts BETWEEN i.ts AND i.ts + 15000
)
SELECT campaign_id,
       count(DISTINCT click_id) AS attributed_clicks,
       count(DISTINCT CASE WHEN iu IS NOT NULL AND cu IS NOT NULL AND iu <> cu THEN click_id END) AS foreign_clicks,
       CASE WHEN count(DISTINCT click_id) = 0 THEN NULL ELSE
         count(DISTINCT CASE WHEN iu IS NOT NULL AND cu IS NOT NULL AND iu <> cu THEN click_id END)::DOUBLE
         / count(DISTINCT click_id) END AS foreign_share
FROM p GROUP BY campaign_id
