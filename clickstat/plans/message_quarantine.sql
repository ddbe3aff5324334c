-- Invalid topic records with their reason and value bytes.
WITH m AS (
  SELECT * FROM impression_messages UNION ALL SELECT * FROM click_messages
), j AS (
  SELECT topic, partition, "offset", value,
         CASE WHEN TRY(decode(value)) IS NOT NULL AND json_valid(TRY(decode(value))) THEN TRY(decode(value)) END AS doc
  FROM m
), r AS (
  SELECT topic, partition, "offset", value,
         CASE WHEN value IS NULL THEN 'null_value'
              WHEN octet_length(value) = 0 OR doc IS NULL OR json_type(doc) <> 'OBJECT' THEN 'malformed'
              WHEN json_type(doc, '$.ts') IS NULL OR json_type(doc, '$.ts') = 'NULL' THEN 'missing_ts'
              WHEN json_type(doc, '$.ts') NOT IN ('BIGINT', 'UBIGINT')
                   OR TRY_CAST(json_extract_string(doc, '$.ts') AS BIGINT) IS NULL THEN 'bad_ts'
              ELSE 'valid' END AS reason
  FROM j
)
SELECT topic, partition, "offset", reason, value FROM r WHERE reason <> 'valid'
