-- Every impression and click pair within the 15 s attribution bound.
SELECT i.impr_id, i.campaign_id, epoch_ms(i.ts) AS impr_ts, c.click_id, epoch_ms(c.ts) AS click_ts
FROM impressions i
JOIN ad_clicks c ON i.impr_id = c.impr_id AND c.ts BETWEEN i.ts AND i.ts + 15000
