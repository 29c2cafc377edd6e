WITH merged AS (
  SELECT date, serial_number, model, capacity_bytes, failure, smart_1_normalized, smart_1_raw, smart_3_normalized, smart_3_raw, smart_4_normalized, smart_4_raw, smart_5_normalized, smart_5_raw, smart_7_normalized, smart_7_raw, smart_9_normalized, smart_9_raw, smart_12_normalized, smart_12_raw, smart_187_normalized, smart_187_raw, smart_188_normalized, smart_188_raw, smart_193_normalized, smart_193_raw, smart_194_normalized, smart_194_raw, smart_197_normalized, smart_197_raw, smart_198_normalized, smart_198_raw, smart_199_normalized, smart_199_raw, smart_241_normalized, smart_241_raw, smart_242_normalized, smart_242_raw, ingested_at, n_versions FROM (
    SELECT *, row_number() OVER (PARTITION BY serial_number, model, date ORDER BY ingested_at DESC) AS r,
           COUNT(*) OVER (PARTITION BY serial_number, model, date) AS n_versions
    FROM drive_days
  ) WHERE r = 1
),
failures AS (SELECT serial_number, model, MIN(date) AS failed_on FROM merged WHERE failure = 1 GROUP BY ALL),
alive AS (
  SELECT m.* FROM merged m LEFT JOIN failures f ON m.serial_number = f.serial_number AND m.model IS NOT DISTINCT FROM f.model
  WHERE f.failed_on IS NULL OR m.date <= f.failed_on
),
scored AS (
  WITH f AS (SELECT date, serial_number, model, COALESCE(capacity_bytes, 0) AS capacity_bytes, COALESCE(failure, 0) AS failure, COALESCE(smart_1_normalized, 0) AS smart_1_normalized, COALESCE(smart_1_raw, 0) AS smart_1_raw, COALESCE(smart_3_normalized, 0) AS smart_3_normalized, COALESCE(smart_3_raw, 0) AS smart_3_raw, COALESCE(smart_4_normalized, 0) AS smart_4_normalized, COALESCE(smart_4_raw, 0) AS smart_4_raw, COALESCE(smart_5_normalized, 0) AS smart_5_normalized, COALESCE(smart_5_raw, 0) AS smart_5_raw, COALESCE(smart_7_normalized, 0) AS smart_7_normalized, COALESCE(smart_7_raw, 0) AS smart_7_raw, COALESCE(smart_9_normalized, 0) AS smart_9_normalized, COALESCE(smart_9_raw, 0) AS smart_9_raw, COALESCE(smart_12_normalized, 0) AS smart_12_normalized, COALESCE(smart_12_raw, 0) AS smart_12_raw, COALESCE(smart_187_normalized, 0) AS smart_187_normalized, COALESCE(smart_187_raw, 0) AS smart_187_raw, COALESCE(smart_188_normalized, 0) AS smart_188_normalized, COALESCE(smart_188_raw, 0) AS smart_188_raw, COALESCE(smart_193_normalized, 0) AS smart_193_normalized, COALESCE(smart_193_raw, 0) AS smart_193_raw, COALESCE(smart_194_normalized, 0) AS smart_194_normalized, COALESCE(smart_194_raw, 0) AS smart_194_raw, COALESCE(smart_197_normalized, 0) AS smart_197_normalized, COALESCE(smart_197_raw, 0) AS smart_197_raw, COALESCE(smart_198_normalized, 0) AS smart_198_normalized, COALESCE(smart_198_raw, 0) AS smart_198_raw, COALESCE(smart_199_normalized, 0) AS smart_199_normalized, COALESCE(smart_199_raw, 0) AS smart_199_raw, COALESCE(smart_241_normalized, 0) AS smart_241_normalized, COALESCE(smart_241_raw, 0) AS smart_241_raw, COALESCE(smart_242_normalized, 0) AS smart_242_normalized, COALESCE(smart_242_raw, 0) AS smart_242_raw, ingested_at FROM alive),
  j AS (
    SELECT f.serial_number, f.model, f.date, f.ingested_at, c.classifier_id, c.center, c.scale, c.gamma, c.bias, c.support,
           list_transform(c.features, lambda n:
             CASE n WHEN 'smart_1_normalized' THEN CAST(f.smart_1_normalized AS DOUBLE) WHEN 'smart_1_raw' THEN CAST(f.smart_1_raw AS DOUBLE) WHEN 'smart_3_normalized' THEN CAST(f.smart_3_normalized AS DOUBLE) WHEN 'smart_3_raw' THEN CAST(f.smart_3_raw AS DOUBLE) WHEN 'smart_4_normalized' THEN CAST(f.smart_4_normalized AS DOUBLE) WHEN 'smart_4_raw' THEN CAST(f.smart_4_raw AS DOUBLE) WHEN 'smart_5_normalized' THEN CAST(f.smart_5_normalized AS DOUBLE) WHEN 'smart_5_raw' THEN CAST(f.smart_5_raw AS DOUBLE) WHEN 'smart_7_normalized' THEN CAST(f.smart_7_normalized AS DOUBLE) WHEN 'smart_7_raw' THEN CAST(f.smart_7_raw AS DOUBLE) WHEN 'smart_9_normalized' THEN CAST(f.smart_9_normalized AS DOUBLE) WHEN 'smart_9_raw' THEN CAST(f.smart_9_raw AS DOUBLE) WHEN 'smart_12_normalized' THEN CAST(f.smart_12_normalized AS DOUBLE) WHEN 'smart_12_raw' THEN CAST(f.smart_12_raw AS DOUBLE) WHEN 'smart_187_normalized' THEN CAST(f.smart_187_normalized AS DOUBLE) WHEN 'smart_187_raw' THEN CAST(f.smart_187_raw AS DOUBLE) WHEN 'smart_188_normalized' THEN CAST(f.smart_188_normalized AS DOUBLE) WHEN 'smart_188_raw' THEN CAST(f.smart_188_raw AS DOUBLE) WHEN 'smart_193_normalized' THEN CAST(f.smart_193_normalized AS DOUBLE) WHEN 'smart_193_raw' THEN CAST(f.smart_193_raw AS DOUBLE) WHEN 'smart_194_normalized' THEN CAST(f.smart_194_normalized AS DOUBLE) WHEN 'smart_194_raw' THEN CAST(f.smart_194_raw AS DOUBLE) WHEN 'smart_197_normalized' THEN CAST(f.smart_197_normalized AS DOUBLE) WHEN 'smart_197_raw' THEN CAST(f.smart_197_raw AS DOUBLE) WHEN 'smart_198_normalized' THEN CAST(f.smart_198_normalized AS DOUBLE) WHEN 'smart_198_raw' THEN CAST(f.smart_198_raw AS DOUBLE) WHEN 'smart_199_normalized' THEN CAST(f.smart_199_normalized AS DOUBLE) WHEN 'smart_199_raw' THEN CAST(f.smart_199_raw AS DOUBLE) WHEN 'smart_241_normalized' THEN CAST(f.smart_241_normalized AS DOUBLE) WHEN 'smart_241_raw' THEN CAST(f.smart_241_raw AS DOUBLE) WHEN 'smart_242_normalized' THEN CAST(f.smart_242_normalized AS DOUBLE) WHEN 'smart_242_raw' THEN CAST(f.smart_242_raw AS DOUBLE) END) AS x
    FROM f JOIN svm_classifiers c ON c.scope = 'model' AND c.model = f.model
  ),
  z AS (SELECT *, CASE WHEN center IS NULL THEN x WHEN scale IS NULL THEN NULL ELSE list_transform(range(1, len(x) + 1), lambda i: (x[i] - center[i]) / scale[i]) END AS z FROM j)
  SELECT serial_number, model, date, ingested_at, classifier_id, CASE WHEN z IS NULL THEN NULL ELSE bias + COALESCE(list_sum(list_transform(support, lambda s: s.coef * exp(-gamma * list_sum(list_transform(range(1, len(z) + 1), lambda i: (s.vector[i] - z[i]) * (s.vector[i] - z[i])))))), 0) END AS decision,
         CASE WHEN CASE WHEN z IS NULL THEN NULL ELSE bias + COALESCE(list_sum(list_transform(support, lambda s: s.coef * exp(-gamma * list_sum(list_transform(range(1, len(z) + 1), lambda i: (s.vector[i] - z[i]) * (s.vector[i] - z[i])))))), 0) END > 0 THEN 1 ELSE 0 END AS prediction
  FROM z
),
alarms AS (SELECT *, lag(date) OVER (PARTITION BY serial_number, model ORDER BY date) AS previous FROM scored WHERE prediction = 1),
starts AS (SELECT serial_number, model, date AS first_alarm FROM alarms WHERE previous IS NULL OR date - previous > 7),
episodes AS (
  SELECT a.serial_number, a.model, s.first_alarm, MAX(a.date) AS last_alarm, COUNT(*) AS n_alarms
  FROM alarms a ASOF JOIN starts s ON a.serial_number = s.serial_number AND a.model = s.model AND a.date >= s.first_alarm
  GROUP BY ALL
)
SELECT e.serial_number, e.model, first_alarm, last_alarm, n_alarms, CASE WHEN failed_on <= last_alarm + 7 THEN failed_on END AS failure_date,
       CASE WHEN failed_on <= last_alarm + 7 THEN 'failed' WHEN last_alarm + 7 > (SELECT MAX(date) FROM drive_days) THEN 'open' ELSE 'false' END AS outcome
FROM episodes e LEFT JOIN failures f ON e.serial_number = f.serial_number AND e.model = f.model
