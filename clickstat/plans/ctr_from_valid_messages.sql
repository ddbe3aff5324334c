-- Click-through rate per campaign and 30 s window from valid topic records only.
WITH m AS (
  SELECT topic, value,
         CASE WHEN TRY(decode(value)) IS NOT NULL AND json_valid(TRY(decode(value))) THEN TRY(decode(value)) END AS doc
  FROM (SELECT * FROM impression_messages UNION ALL SELECT * FROM click_messages)
), v AS (
  SELECT topic, doc FROM m
  WHERE doc IS NOT NULL AND json_type(doc) = 'OBJECT'
    AND json_type(doc, '$.ts') IN ('BIGINT', 'UBIGINT')
    AND TRY_CAST(json_extract_string(doc, '$.ts') AS BIGINT) IS NOT NULL
), i AS (
  SELECT json_extract_string(doc, '$.impr_id') AS impr_id, json_extract_string(doc, '$.campaign_id') AS campaign_id,
         CAST(json_extract_string(doc, '$.ts') AS BIGINT) AS ts
  FROM v WHERE topic = 'impressions'
), c AS (
  SELECT json_extract_string(doc, '$.click_id') AS click_id, json_extract_string(doc, '$.impr_id') AS impr_id,
         CAST(json_extract_string(doc, '$.ts') AS BIGINT) AS ts
  FROM v WHERE topic = 'clicks'
)
SELECT i.campaign_id,
       epoch_ms(i.ts // 30000 * 30000) AS window_start,
       epoch_ms(i.ts // 30000 * 30000 + 30000) AS window_end,
       count(DISTINCT i.impr_id) AS impressions,
       count(DISTINCT c.click_id) AS clicks,
       count(DISTINCT c.click_id)::DOUBLE / count(DISTINCT i.impr_id) AS ctr
FROM i JOIN c ON i.impr_id = c.impr_id AND c.ts BETWEEN i.ts AND i.ts + 15000
GROUP BY 1, 2, 3
