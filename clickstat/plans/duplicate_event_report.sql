-- Rows, distinct rows, null ids and ids carried by several distinct rows, per event table.
WITH di AS (SELECT DISTINCT * FROM impressions), dc AS (SELECT DISTINCT * FROM ad_clicks)
SELECT 'impressions' AS table_name,
       (SELECT count(*) FROM impressions) AS rows,
       (SELECT count(*) FROM di) AS distinct_rows,
       (SELECT count(*) FROM impressions WHERE impr_id IS NULL) AS null_ids,
       (SELECT count(*) FROM (SELECT impr_id FROM di WHERE impr_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2)) AS conflicting_ids
UNION ALL
SELECT 'ad_clicks',
       (SELECT count(*) FROM ad_clicks),
       (SELECT count(*) FROM dc),
       (SELECT count(*) FROM ad_clicks WHERE click_id IS NULL),
       (SELECT count(*) FROM (SELECT click_id FROM dc WHERE click_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2))
