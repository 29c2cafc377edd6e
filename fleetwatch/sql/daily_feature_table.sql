WITH m AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY serial_number, model, date ORDER BY ingested_at DESC) AS r FROM drive_days
  ) WHERE r = 1
),
f AS (SELECT date, serial_number, model, COALESCE(capacity_bytes, 0) AS capacity_bytes, COALESCE(failure, 0) AS failure, COALESCE(smart_1_normalized, 0) AS smart_1_normalized, COALESCE(smart_1_raw, 0) AS smart_1_raw, COALESCE(smart_3_normalized, 0) AS smart_3_normalized, COALESCE(smart_3_raw, 0) AS smart_3_raw, COALESCE(smart_4_normalized, 0) AS smart_4_normalized, COALESCE(smart_4_raw, 0) AS smart_4_raw, COALESCE(smart_5_normalized, 0) AS smart_5_normalized, COALESCE(smart_5_raw, 0) AS smart_5_raw, COALESCE(smart_7_normalized, 0) AS smart_7_normalized, COALESCE(smart_7_raw, 0) AS smart_7_raw, COALESCE(smart_9_normalized, 0) AS smart_9_normalized, COALESCE(smart_9_raw, 0) AS smart_9_raw, COALESCE(smart_12_normalized, 0) AS smart_12_normalized, COALESCE(smart_12_raw, 0) AS smart_12_raw, COALESCE(smart_187_normalized, 0) AS smart_187_normalized, COALESCE(smart_187_raw, 0) AS smart_187_raw, COALESCE(smart_188_normalized, 0) AS smart_188_normalized, COALESCE(smart_188_raw, 0) AS smart_188_raw, COALESCE(smart_193_normalized, 0) AS smart_193_normalized, COALESCE(smart_193_raw, 0) AS smart_193_raw, COALESCE(smart_194_normalized, 0) AS smart_194_normalized, COALESCE(smart_194_raw, 0) AS smart_194_raw, COALESCE(smart_197_normalized, 0) AS smart_197_normalized, COALESCE(smart_197_raw, 0) AS smart_197_raw, COALESCE(smart_198_normalized, 0) AS smart_198_normalized, COALESCE(smart_198_raw, 0) AS smart_198_raw, COALESCE(smart_199_normalized, 0) AS smart_199_normalized, COALESCE(smart_199_raw, 0) AS smart_199_raw, COALESCE(smart_241_normalized, 0) AS smart_241_normalized, COALESCE(smart_241_raw, 0) AS smart_241_raw, COALESCE(smart_242_normalized, 0) AS smart_242_normalized, COALESCE(smart_242_raw, 0) AS smart_242_raw, ingested_at FROM m),
d AS (
  SELECT f.*, COALESCE(smart_1_normalized - lag(smart_1_normalized) OVER w, 0) AS del_smart_1_normalized, COALESCE(smart_5_raw - lag(smart_5_raw) OVER w, 0) AS del_smart_5_raw, COALESCE(smart_187_normalized - lag(smart_187_normalized) OVER w, 0) AS del_smart_187_normalized, COALESCE(smart_188_raw - lag(smart_188_raw) OVER w, 0) AS del_smart_188_raw, COALESCE(smart_197_normalized - lag(smart_197_normalized) OVER w, 0) AS del_smart_197_normalized, COALESCE(smart_198_raw - lag(smart_198_raw) OVER w, 0) AS del_smart_198_raw
  FROM f WINDOW w AS (PARTITION BY serial_number, model ORDER BY date NULLS FIRST, ingested_at NULLS FIRST, failure NULLS FIRST, smart_1_normalized NULLS FIRST, smart_1_raw NULLS FIRST, smart_3_normalized NULLS FIRST, smart_3_raw NULLS FIRST, smart_4_normalized NULLS FIRST, smart_4_raw NULLS FIRST, smart_5_normalized NULLS FIRST, smart_5_raw NULLS FIRST, smart_7_normalized NULLS FIRST, smart_7_raw NULLS FIRST, smart_9_normalized NULLS FIRST, smart_9_raw NULLS FIRST, smart_12_normalized NULLS FIRST, smart_12_raw NULLS FIRST, smart_187_normalized NULLS FIRST, smart_187_raw NULLS FIRST, smart_188_normalized NULLS FIRST, smart_188_raw NULLS FIRST, smart_193_normalized NULLS FIRST, smart_193_raw NULLS FIRST, smart_194_normalized NULLS FIRST, smart_194_raw NULLS FIRST, smart_197_normalized NULLS FIRST, smart_197_raw NULLS FIRST, smart_198_normalized NULLS FIRST, smart_198_raw NULLS FIRST, smart_199_normalized NULLS FIRST, smart_199_raw NULLS FIRST, smart_241_normalized NULLS FIRST, smart_241_raw NULLS FIRST, smart_242_normalized NULLS FIRST, smart_242_raw NULLS FIRST)
)
SELECT a.date, a.serial_number, a.model, CAST(a.failure AS INTEGER) AS failure, [CAST(a.smart_1_normalized AS DOUBLE), CAST(a.smart_5_raw AS DOUBLE), CAST(a.smart_187_normalized AS DOUBLE), CAST(a.smart_188_raw AS DOUBLE), CAST(a.smart_197_normalized AS DOUBLE), CAST(a.smart_198_raw AS DOUBLE), CAST(a.del_smart_1_normalized AS DOUBLE), CAST(a.del_smart_5_raw AS DOUBLE), CAST(a.del_smart_187_normalized AS DOUBLE), CAST(a.del_smart_188_raw AS DOUBLE), CAST(a.del_smart_197_normalized AS DOUBLE), CAST(a.del_smart_198_raw AS DOUBLE)] AS features,
       CAST((SELECT MAX(b.failure) FROM f b WHERE a.serial_number = b.serial_number AND a.model IS NOT DISTINCT FROM b.model AND b.date BETWEEN a.date AND a.date + 7) AS INTEGER) AS label
FROM d a
