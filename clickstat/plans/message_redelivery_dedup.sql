-- One row per group of byte-equal records at its first delivery, with the group size.
WITH m AS (SELECT * FROM impression_messages UNION ALL SELECT * FROM click_messages),
r AS (
  SELECT topic, partition, "offset",
         row_number() OVER (PARTITION BY topic, key, value ORDER BY partition, "offset") AS rn,
         count(*) OVER (PARTITION BY topic, key, value) AS copies
  FROM m
)
SELECT topic, partition, "offset", copies FROM r WHERE rn = 1
