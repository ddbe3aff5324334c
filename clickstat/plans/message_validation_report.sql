-- Topic records per topic, partition and validity reason.
WITH m AS (
  SELECT * FROM impression_messages UNION ALL SELECT * FROM click_messages
), s AS (
  SELECT topic, partition, value, TRY(decode(value)) AS text FROM m
), j AS (
  SELECT topic, partition, value, text,
         CASE WHEN text IS NOT NULL AND json_valid(text) THEN text END AS doc
  FROM s
), t AS (
  SELECT topic, partition, value, text, doc,
         json_type(doc) AS doc_type, json_type(doc, '$.ts') AS ts_type,
         TRY_CAST(json_extract_string(doc, '$.ts') AS BIGINT) AS ts_int
  FROM j
)
SELECT topic, partition,
       CASE WHEN value IS NULL THEN 'null_value'
            WHEN octet_length(value) = 0 OR doc IS NULL OR doc_type <> 'OBJECT' THEN 'malformed'
            WHEN ts_type IS NULL OR ts_type = 'NULL' THEN 'missing_ts'
            WHEN ts_type NOT IN ('BIGINT', 'UBIGINT') OR ts_int IS NULL THEN 'bad_ts'
            ELSE 'valid' END AS reason,
       count(*) AS records
FROM t GROUP BY 1, 2, 3
