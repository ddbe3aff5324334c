-- The ten campaigns with the most distinct attributed clicks on each UTC day.
WITH d AS (
  SELECT CAST(epoch_ms(i.ts) AS DATE) AS day, i.campaign_id, count(DISTINCT c.click_id) AS clicks
  FROM impressions i
  JOIN ad_clicks c ON i.impr_id = c.impr_id AND c.ts BETWEEN i.ts AND i.ts + 15000
  WHERE i.campaign_id IS NOT NULL
  GROUP BY 1, 2
), r AS (
  SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY clicks DESC, encode(campaign_id) ASC) AS INTEGER) AS rank,
         campaign_id, clicks
  FROM d
)
SELECT * FROM r WHERE rank <= 10
