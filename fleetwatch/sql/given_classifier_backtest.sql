WITH f AS (SELECT date, serial_number, model, COALESCE(capacity_bytes, 0) AS capacity_bytes, COALESCE(failure, 0) AS failure, COALESCE(smart_1_normalized, 0) AS smart_1_normalized, COALESCE(smart_1_raw, 0) AS smart_1_raw, COALESCE(smart_3_normalized, 0) AS smart_3_normalized, COALESCE(smart_3_raw, 0) AS smart_3_raw, COALESCE(smart_4_normalized, 0) AS smart_4_normalized, COALESCE(smart_4_raw, 0) AS smart_4_raw, COALESCE(smart_5_normalized, 0) AS smart_5_normalized, COALESCE(smart_5_raw, 0) AS smart_5_raw, COALESCE(smart_7_normalized, 0) AS smart_7_normalized, COALESCE(smart_7_raw, 0) AS smart_7_raw, COALESCE(smart_9_normalized, 0) AS smart_9_normalized, COALESCE(smart_9_raw, 0) AS smart_9_raw, COALESCE(smart_12_normalized, 0) AS smart_12_normalized, COALESCE(smart_12_raw, 0) AS smart_12_raw, COALESCE(smart_187_normalized, 0) AS smart_187_normalized, COALESCE(smart_187_raw, 0) AS smart_187_raw, COALESCE(smart_188_normalized, 0) AS smart_188_normalized, COALESCE(smart_188_raw, 0) AS smart_188_raw, COALESCE(smart_193_normalized, 0) AS smart_193_normalized, COALESCE(smart_193_raw, 0) AS smart_193_raw, COALESCE(smart_194_normalized, 0) AS smart_194_normalized, COALESCE(smart_194_raw, 0) AS smart_194_raw, COALESCE(smart_197_normalized, 0) AS smart_197_normalized, COALESCE(smart_197_raw, 0) AS smart_197_raw, COALESCE(smart_198_normalized, 0) AS smart_198_normalized, COALESCE(smart_198_raw, 0) AS smart_198_raw, COALESCE(smart_199_normalized, 0) AS smart_199_normalized, COALESCE(smart_199_raw, 0) AS smart_199_raw, COALESCE(smart_241_normalized, 0) AS smart_241_normalized, COALESCE(smart_241_raw, 0) AS smart_241_raw, COALESCE(smart_242_normalized, 0) AS smart_242_normalized, COALESCE(smart_242_raw, 0) AS smart_242_raw, ingested_at FROM drive_days),
d AS (
  SELECT f.*, COALESCE(smart_1_normalized - lag(smart_1_normalized) OVER w, 0) AS del_smart_1_normalized, COALESCE(smart_5_raw - lag(smart_5_raw) OVER w, 0) AS del_smart_5_raw, COALESCE(smart_187_normalized - lag(smart_187_normalized) OVER w, 0) AS del_smart_187_normalized, COALESCE(smart_188_raw - lag(smart_188_raw) OVER w, 0) AS del_smart_188_raw, COALESCE(smart_197_normalized - lag(smart_197_normalized) OVER w, 0) AS del_smart_197_normalized, COALESCE(smart_198_raw - lag(smart_198_raw) OVER w, 0) AS del_smart_198_raw
  FROM f WINDOW w AS (PARTITION BY serial_number, model ORDER BY date NULLS FIRST, ingested_at NULLS FIRST, failure NULLS FIRST, smart_1_normalized NULLS FIRST, smart_1_raw NULLS FIRST, smart_3_normalized NULLS FIRST, smart_3_raw NULLS FIRST, smart_4_normalized NULLS FIRST, smart_4_raw NULLS FIRST, smart_5_normalized NULLS FIRST, smart_5_raw NULLS FIRST, smart_7_normalized NULLS FIRST, smart_7_raw NULLS FIRST, smart_9_normalized NULLS FIRST, smart_9_raw NULLS FIRST, smart_12_normalized NULLS FIRST, smart_12_raw NULLS FIRST, smart_187_normalized NULLS FIRST, smart_187_raw NULLS FIRST, smart_188_normalized NULLS FIRST, smart_188_raw NULLS FIRST, smart_193_normalized NULLS FIRST, smart_193_raw NULLS FIRST, smart_194_normalized NULLS FIRST, smart_194_raw NULLS FIRST, smart_197_normalized NULLS FIRST, smart_197_raw NULLS FIRST, smart_198_normalized NULLS FIRST, smart_198_raw NULLS FIRST, smart_199_normalized NULLS FIRST, smart_199_raw NULLS FIRST, smart_241_normalized NULLS FIRST, smart_241_raw NULLS FIRST, smart_242_normalized NULLS FIRST, smart_242_raw NULLS FIRST)
),
cal AS (SELECT DISTINCT date AS day FROM f),
eligible AS (SELECT c.day FROM cal c WHERE EXISTS (SELECT 1 FROM f t WHERE t.date >= c.day - 7 AND t.date < c.day)),
test AS (
  SELECT a.date AS day, a.serial_number, a.model,
         CAST((SELECT MAX(b.failure) FROM f b WHERE a.serial_number = b.serial_number AND a.model IS NOT DISTINCT FROM b.model AND b.date BETWEEN a.date AND a.date + 7) AS INTEGER) AS label,
         [CAST(smart_1_normalized AS DOUBLE), CAST(smart_5_raw AS DOUBLE), CAST(smart_187_normalized AS DOUBLE), CAST(smart_188_raw AS DOUBLE), CAST(smart_197_normalized AS DOUBLE), CAST(smart_198_raw AS DOUBLE), CAST(del_smart_1_normalized AS DOUBLE), CAST(del_smart_5_raw AS DOUBLE), CAST(del_smart_187_normalized AS DOUBLE), CAST(del_smart_188_raw AS DOUBLE), CAST(del_smart_197_normalized AS DOUBLE), CAST(del_smart_198_raw AS DOUBLE)] AS features
  FROM d a JOIN eligible e ON a.date = e.day
),
j AS (
  SELECT t.day, t.label, c.center, c.scale, c.gamma, c.bias, c.support,
         list_transform(c.features, lambda n: t.features[list_position(['smart_1_normalized', 'smart_5_raw', 'smart_187_normalized', 'smart_188_raw', 'smart_197_normalized', 'smart_198_raw', 'del_smart_1_normalized', 'del_smart_5_raw', 'del_smart_187_normalized', 'del_smart_188_raw', 'del_smart_197_normalized', 'del_smart_198_raw'], n)]) AS x
  FROM test t JOIN svm_classifiers c ON c.scope = 'day' AND c.day = t.day
),
z AS (SELECT *, CASE WHEN center IS NULL THEN x WHEN scale IS NULL THEN NULL ELSE list_transform(range(1, len(x) + 1), lambda i: (x[i] - center[i]) / scale[i]) END AS z FROM j),
s AS (SELECT day, label, CASE WHEN CASE WHEN z IS NULL THEN NULL ELSE bias + COALESCE(list_sum(list_transform(support, lambda s: s.coef * exp(-gamma * list_sum(list_transform(range(1, len(z) + 1), lambda i: (s.vector[i] - z[i]) * (s.vector[i] - z[i])))))), 0) END > 0 THEN 1 ELSE 0 END AS prediction FROM z),
c AS (
  SELECT day,
         CAST(COUNT(CASE WHEN label = 1 AND prediction = 1 THEN 1 END) AS BIGINT) AS tp,
         CAST(COUNT(CASE WHEN label = 1 THEN 1 END) AS BIGINT) AS n_failed,
         CAST(COUNT(CASE WHEN label = 0 AND prediction = 1 THEN 1 END) AS BIGINT) AS fp,
         CAST(COUNT(CASE WHEN label = 0 THEN 1 END) AS BIGINT) AS n_good
  FROM s GROUP BY day
)
SELECT day, tp, n_failed, fp, n_good,
       CASE WHEN n_failed = 0 THEN 0.0 ELSE 100.0 * tp / n_failed END AS prediction_rate,
       CASE WHEN n_good = 0 THEN 0.0 ELSE 100.0 * fp / n_good END AS false_alarm_rate
FROM c
