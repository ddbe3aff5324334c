-- Click-through rate per campaign and UTC hour, distinct ids within the hour.
SELECT i.campaign_id,
       epoch_ms(i.ts // 3600000 * 3600000) AS window_start,
       epoch_ms(i.ts // 3600000 * 3600000 + 3600000) AS window_end,
       count(DISTINCT i.impr_id) AS impressions,
       count(DISTINCT c.click_id) AS clicks,
       count(DISTINCT c.click_id)::DOUBLE / count(DISTINCT i.impr_id) AS ctr
FROM impressions i
JOIN ad_clicks c ON i.impr_id = c.impr_id AND c.ts BETWEEN i.ts AND i.ts + 15000
GROUP BY 1, 2, 3
