-- Users per UTC day by the number of distinct impressions they saw.
WITH u AS (
  SELECT user_id, CAST(epoch_ms(ts) AS DATE) AS day, count(DISTINCT impr_id) AS seen
  FROM impressions WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
)
SELECT day, seen, count(*) AS users FROM u WHERE seen > 0 GROUP BY 1, 2
