-- Impression campaign ids missing from the campaign list, with the likely intended id.
WITH u AS (
  SELECT campaign_id, count(*) AS rows FROM impressions i
  WHERE NOT EXISTS (SELECT 1 FROM campaigns c WHERE c.campaign_id = i.campaign_id)
  GROUP BY 1
), f AS (
  SELECT lower(campaign_id) AS folded, min(campaign_id) AS likely_campaign
  FROM campaigns GROUP BY 1 HAVING count(*) = 1
)
SELECT u.campaign_id, u.rows, f.likely_campaign
FROM u LEFT JOIN f
  ON lower(regexp_replace(u.campaign_id, '^[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+|[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]+$', '', 'g')) = f.folded
