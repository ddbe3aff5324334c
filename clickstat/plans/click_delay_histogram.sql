-- Links between distinct impression and click rows with the same id, by whole seconds of delay.
WITH i AS (SELECT DISTINCT * FROM impressions), c AS (SELECT DISTINCT * FROM ad_clicks)
SELECT CAST(floor((c.ts - i.ts) / 1000) AS BIGINT) AS delay_s, count(*) AS links
FROM i JOIN c ON i.impr_id = c.impr_id
WHERE i.ts IS NOT NULL AND c.ts IS NOT NULL
GROUP BY 1
