WITH scored AS (
  WITH f AS (SELECT date, serial_number, model, COALESCE(capacity_bytes, 0) AS capacity_bytes, COALESCE(failure, 0) AS failure, COALESCE(smart_1_normalized, 0) AS smart_1_normalized, COALESCE(smart_1_raw, 0) AS smart_1_raw, COALESCE(smart_3_normalized, 0) AS smart_3_normalized, COALESCE(smart_3_raw, 0) AS smart_3_raw, COALESCE(smart_4_normalized, 0) AS smart_4_normalized, COALESCE(smart_4_raw, 0) AS smart_4_raw, COALESCE(smart_5_normalized, 0) AS smart_5_normalized, COALESCE(smart_5_raw, 0) AS smart_5_raw, COALESCE(smart_7_normalized, 0) AS smart_7_normalized, COALESCE(smart_7_raw, 0) AS smart_7_raw, COALESCE(smart_9_normalized, 0) AS smart_9_normalized, COALESCE(smart_9_raw, 0) AS smart_9_raw, COALESCE(smart_12_normalized, 0) AS smart_12_normalized, COALESCE(smart_12_raw, 0) AS smart_12_raw, COALESCE(smart_187_normalized, 0) AS smart_187_normalized, COALESCE(smart_187_raw, 0) AS smart_187_raw, COALESCE(smart_188_normalized, 0) AS smart_188_normalized, COALESCE(smart_188_raw, 0) AS smart_188_raw, COALESCE(smart_193_normalized, 0) AS smart_193_normalized, COALESCE(smart_193_raw, 0) AS smart_193_raw, COALESCE(smart_194_normalized, 0) AS smart_194_normalized, COALESCE(smart_194_raw, 0) AS smart_194_raw, COALESCE(smart_197_normalized, 0) AS smart_197_normalized, COALESCE(smart_197_raw, 0) AS smart_197_raw, COALESCE(smart_198_normalized, 0) AS smart_198_normalized, COALESCE(smart_198_raw, 0) AS smart_198_raw, COALESCE(smart_199_normalized, 0) AS smart_199_normalized, COALESCE(smart_199_raw, 0) AS smart_199_raw, COALESCE(smart_241_normalized, 0) AS smart_241_normalized, COALESCE(smart_241_raw, 0) AS smart_241_raw, COALESCE(smart_242_normalized, 0) AS smart_242_normalized, COALESCE(smart_242_raw, 0) AS smart_242_raw, ingested_at FROM drive_days),
  d AS (
    SELECT f.*, COALESCE(smart_1_normalized - lag(smart_1_normalized) OVER w, 0) AS del_smart_1_normalized, COALESCE(smart_5_raw - lag(smart_5_raw) OVER w, 0) AS del_smart_5_raw, COALESCE(smart_187_normalized - lag(smart_187_normalized) OVER w, 0) AS del_smart_187_normalized, COALESCE(smart_188_raw - lag(smart_188_raw) OVER w, 0) AS del_smart_188_raw, COALESCE(smart_197_normalized - lag(smart_197_normalized) OVER w, 0) AS del_smart_197_normalized, COALESCE(smart_198_raw - lag(smart_198_raw) OVER w, 0) AS del_smart_198_raw
    FROM f WINDOW w AS (PARTITION BY serial_number, model ORDER BY date NULLS FIRST, ingested_at NULLS FIRST, failure NULLS FIRST, smart_1_normalized NULLS FIRST, smart_1_raw NULLS FIRST, smart_3_normalized NULLS FIRST, smart_3_raw NULLS FIRST, smart_4_normalized NULLS FIRST, smart_4_raw NULLS FIRST, smart_5_normalized NULLS FIRST, smart_5_raw NULLS FIRST, smart_7_normalized NULLS FIRST, smart_7_raw NULLS FIRST, smart_9_normalized NULLS FIRST, smart_9_raw NULLS FIRST, smart_12_normalized NULLS FIRST, smart_12_raw NULLS FIRST, smart_187_normalized NULLS FIRST, smart_187_raw NULLS FIRST, smart_188_normalized NULLS FIRST, smart_188_raw NULLS FIRST, smart_193_normalized NULLS FIRST, smart_193_raw NULLS FIRST, smart_194_normalized NULLS FIRST, smart_194_raw NULLS FIRST, smart_197_normalized NULLS FIRST, smart_197_raw NULLS FIRST, smart_198_normalized NULLS FIRST, smart_198_raw NULLS FIRST, smart_199_normalized NULLS FIRST, smart_199_raw NULLS FIRST, smart_241_normalized NULLS FIRST, smart_241_raw NULLS FIRST, smart_242_normalized NULLS FIRST, smart_242_raw NULLS FIRST)
  ),
  j AS (
    SELECT d.serial_number, d.model, d.date, c.classifier_id, c.center, c.scale, c.gamma, c.bias, c.support,
           list_transform(c.features, lambda n:
             CASE n WHEN 'smart_1_normalized' THEN CAST(d.smart_1_normalized AS DOUBLE) WHEN 'smart_1_raw' THEN CAST(d.smart_1_raw AS DOUBLE) WHEN 'smart_3_normalized' THEN CAST(d.smart_3_normalized AS DOUBLE) WHEN 'smart_3_raw' THEN CAST(d.smart_3_raw AS DOUBLE) WHEN 'smart_4_normalized' THEN CAST(d.smart_4_normalized AS DOUBLE) WHEN 'smart_4_raw' THEN CAST(d.smart_4_raw AS DOUBLE) WHEN 'smart_5_normalized' THEN CAST(d.smart_5_normalized AS DOUBLE) WHEN 'smart_5_raw' THEN CAST(d.smart_5_raw AS DOUBLE) WHEN 'smart_7_normalized' THEN CAST(d.smart_7_normalized AS DOUBLE) WHEN 'smart_7_raw' THEN CAST(d.smart_7_raw AS DOUBLE) WHEN 'smart_9_normalized' THEN CAST(d.smart_9_normalized AS DOUBLE) WHEN 'smart_9_raw' THEN CAST(d.smart_9_raw AS DOUBLE) WHEN 'smart_12_normalized' THEN CAST(d.smart_12_normalized AS DOUBLE) WHEN 'smart_12_raw' THEN CAST(d.smart_12_raw AS DOUBLE) WHEN 'smart_187_normalized' THEN CAST(d.smart_187_normalized AS DOUBLE) WHEN 'smart_187_raw' THEN CAST(d.smart_187_raw AS DOUBLE) WHEN 'smart_188_normalized' THEN CAST(d.smart_188_normalized AS DOUBLE) WHEN 'smart_188_raw' THEN CAST(d.smart_188_raw AS DOUBLE) WHEN 'smart_193_normalized' THEN CAST(d.smart_193_normalized AS DOUBLE) WHEN 'smart_193_raw' THEN CAST(d.smart_193_raw AS DOUBLE) WHEN 'smart_194_normalized' THEN CAST(d.smart_194_normalized AS DOUBLE) WHEN 'smart_194_raw' THEN CAST(d.smart_194_raw AS DOUBLE) WHEN 'smart_197_normalized' THEN CAST(d.smart_197_normalized AS DOUBLE) WHEN 'smart_197_raw' THEN CAST(d.smart_197_raw AS DOUBLE) WHEN 'smart_198_normalized' THEN CAST(d.smart_198_normalized AS DOUBLE) WHEN 'smart_198_raw' THEN CAST(d.smart_198_raw AS DOUBLE) WHEN 'smart_199_normalized' THEN CAST(d.smart_199_normalized AS DOUBLE) WHEN 'smart_199_raw' THEN CAST(d.smart_199_raw AS DOUBLE) WHEN 'smart_241_normalized' THEN CAST(d.smart_241_normalized AS DOUBLE) WHEN 'smart_241_raw' THEN CAST(d.smart_241_raw AS DOUBLE) WHEN 'smart_242_normalized' THEN CAST(d.smart_242_normalized AS DOUBLE) WHEN 'smart_242_raw' THEN CAST(d.smart_242_raw AS DOUBLE) WHEN 'del_smart_1_normalized' THEN CAST(d.del_smart_1_normalized AS DOUBLE) WHEN 'del_smart_5_raw' THEN CAST(d.del_smart_5_raw AS DOUBLE) WHEN 'del_smart_187_normalized' THEN CAST(d.del_smart_187_normalized AS DOUBLE) WHEN 'del_smart_188_raw' THEN CAST(d.del_smart_188_raw AS DOUBLE) WHEN 'del_smart_197_normalized' THEN CAST(d.del_smart_197_normalized AS DOUBLE) WHEN 'del_smart_198_raw' THEN CAST(d.del_smart_198_raw AS DOUBLE) END) AS x
    FROM d JOIN svm_classifiers c ON c.scope = 'day' AND c.day = d.date
  ),
  z AS (SELECT *, CASE WHEN center IS NULL THEN x WHEN scale IS NULL THEN NULL ELSE list_transform(range(1, len(x) + 1), lambda i: (x[i] - center[i]) / scale[i]) END AS z FROM j)
  SELECT serial_number, model, date, classifier_id, CASE WHEN z IS NULL THEN NULL ELSE bias + COALESCE(list_sum(list_transform(support, lambda s: s.coef * exp(-gamma * list_sum(list_transform(range(1, len(z) + 1), lambda i: (s.vector[i] - z[i]) * (s.vector[i] - z[i])))))), 0) END AS decision,
         CASE WHEN CASE WHEN z IS NULL THEN NULL ELSE bias + COALESCE(list_sum(list_transform(support, lambda s: s.coef * exp(-gamma * list_sum(list_transform(range(1, len(z) + 1), lambda i: (s.vector[i] - z[i]) * (s.vector[i] - z[i])))))), 0) END > 0 THEN 1 ELSE 0 END AS prediction
  FROM z
),
failures AS (SELECT serial_number, model, MIN(date) AS failure_date FROM drive_days WHERE failure = 1 GROUP BY ALL)
SELECT f.serial_number, f.model, f.failure_date, COUNT(s.prediction) AS n_scored, COUNT(*) FILTER (s.prediction = 1) AS n_alarms,
       MIN(s.date) FILTER (s.prediction = 1) AS first_alarm, CAST(f.failure_date - MIN(s.date) FILTER (s.prediction = 1) AS INTEGER) AS lead_days
FROM failures f LEFT JOIN scored s
  ON f.serial_number = s.serial_number AND f.model IS NOT DISTINCT FROM s.model AND s.date BETWEEN f.failure_date - 7 AND f.failure_date
GROUP BY f.serial_number, f.model, f.failure_date
