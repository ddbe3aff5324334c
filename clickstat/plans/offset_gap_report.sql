-- Offset range, records and missing offsets per topic partition.
WITH m AS (SELECT * FROM impression_messages UNION ALL SELECT * FROM click_messages)
SELECT topic, partition, min("offset") AS min_offset, max("offset") AS max_offset, count(*) AS records,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets
FROM m GROUP BY 1, 2
