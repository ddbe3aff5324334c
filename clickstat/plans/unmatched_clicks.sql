-- Click rows without a pair, by the first reason that applies.
WITH spans AS (
  SELECT impr_id, min(ts) AS first_ts, max(ts) AS last_ts
  FROM impressions WHERE impr_id IS NOT NULL AND ts IS NOT NULL GROUP BY impr_id
), lost AS (
  SELECT c.* FROM ad_clicks c
  WHERE NOT EXISTS (SELECT 1 FROM impressions i
                    WHERE i.impr_id = c.impr_id AND c.ts BETWEEN i.ts AND i.ts + 15000)
)
SELECT CASE WHEN l.impr_id IS NULL THEN 'null_key'
            WHEN l.ts IS NULL THEN 'null_ts'
            WHEN s.first_ts IS NULL THEN 'orphan'
            WHEN s.first_ts > l.ts THEN 'too_early'
            WHEN s.last_ts < l.ts - 15000 THEN 'too_late'
            ELSE 'between' END AS reason,
       count(*) AS click_rows, count(DISTINCT l.click_id) AS distinct_click_ids
FROM lost l LEFT JOIN spans s ON l.impr_id = s.impr_id
GROUP BY 1
