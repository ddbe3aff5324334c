-- Records and distinct keys per topic and UTC minute of broker append time.
WITH m AS (SELECT * FROM impression_messages UNION ALL SELECT * FROM click_messages)
SELECT topic, make_timestamp(epoch_us("timestamp") // 60000000 * 60000000) AS minute_start,
       count(*) AS records, count(DISTINCT key) AS distinct_keys
FROM m GROUP BY 1, 2
