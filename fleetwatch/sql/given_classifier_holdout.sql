WITH f AS (SELECT date, serial_number, model, COALESCE(capacity_bytes, 0) AS capacity_bytes, COALESCE(failure, 0) AS failure, COALESCE(smart_1_normalized, 0) AS smart_1_normalized, COALESCE(smart_1_raw, 0) AS smart_1_raw, COALESCE(smart_3_normalized, 0) AS smart_3_normalized, COALESCE(smart_3_raw, 0) AS smart_3_raw, COALESCE(smart_4_normalized, 0) AS smart_4_normalized, COALESCE(smart_4_raw, 0) AS smart_4_raw, COALESCE(smart_5_normalized, 0) AS smart_5_normalized, COALESCE(smart_5_raw, 0) AS smart_5_raw, COALESCE(smart_7_normalized, 0) AS smart_7_normalized, COALESCE(smart_7_raw, 0) AS smart_7_raw, COALESCE(smart_9_normalized, 0) AS smart_9_normalized, COALESCE(smart_9_raw, 0) AS smart_9_raw, COALESCE(smart_12_normalized, 0) AS smart_12_normalized, COALESCE(smart_12_raw, 0) AS smart_12_raw, COALESCE(smart_187_normalized, 0) AS smart_187_normalized, COALESCE(smart_187_raw, 0) AS smart_187_raw, COALESCE(smart_188_normalized, 0) AS smart_188_normalized, COALESCE(smart_188_raw, 0) AS smart_188_raw, COALESCE(smart_193_normalized, 0) AS smart_193_normalized, COALESCE(smart_193_raw, 0) AS smart_193_raw, COALESCE(smart_194_normalized, 0) AS smart_194_normalized, COALESCE(smart_194_raw, 0) AS smart_194_raw, COALESCE(smart_197_normalized, 0) AS smart_197_normalized, COALESCE(smart_197_raw, 0) AS smart_197_raw, COALESCE(smart_198_normalized, 0) AS smart_198_normalized, COALESCE(smart_198_raw, 0) AS smart_198_raw, COALESCE(smart_199_normalized, 0) AS smart_199_normalized, COALESCE(smart_199_raw, 0) AS smart_199_raw, COALESCE(smart_241_normalized, 0) AS smart_241_normalized, COALESCE(smart_241_raw, 0) AS smart_241_raw, COALESCE(smart_242_normalized, 0) AS smart_242_normalized, COALESCE(smart_242_raw, 0) AS smart_242_raw, ingested_at FROM drive_days),
drv AS (
  SELECT serial_number, model, MAX(failure) AS label,
         CASE WHEN CAST('0x' || substr(md5(concat_ws('|', '42', serial_number, model)), 1, 8) AS BIGINT) / 4294967296.0 < 0.7 THEN 'train' ELSE 'test' END AS part
  FROM f GROUP BY serial_number, model
),
ranked AS (
  SELECT f.*, d.label, d.part,
         row_number() OVER (PARTITION BY f.serial_number, f.model ORDER BY f.date DESC NULLS LAST, f.ingested_at DESC NULLS LAST, f.failure DESC NULLS LAST, f.smart_1_normalized DESC NULLS LAST, f.smart_1_raw DESC NULLS LAST, f.smart_3_normalized DESC NULLS LAST, f.smart_3_raw DESC NULLS LAST, f.smart_4_normalized DESC NULLS LAST, f.smart_4_raw DESC NULLS LAST, f.smart_5_normalized DESC NULLS LAST, f.smart_5_raw DESC NULLS LAST, f.smart_7_normalized DESC NULLS LAST, f.smart_7_raw DESC NULLS LAST, f.smart_9_normalized DESC NULLS LAST, f.smart_9_raw DESC NULLS LAST, f.smart_12_normalized DESC NULLS LAST, f.smart_12_raw DESC NULLS LAST, f.smart_187_normalized DESC NULLS LAST, f.smart_187_raw DESC NULLS LAST, f.smart_188_normalized DESC NULLS LAST, f.smart_188_raw DESC NULLS LAST, f.smart_193_normalized DESC NULLS LAST, f.smart_193_raw DESC NULLS LAST, f.smart_194_normalized DESC NULLS LAST, f.smart_194_raw DESC NULLS LAST, f.smart_197_normalized DESC NULLS LAST, f.smart_197_raw DESC NULLS LAST, f.smart_198_normalized DESC NULLS LAST, f.smart_198_raw DESC NULLS LAST, f.smart_199_normalized DESC NULLS LAST, f.smart_199_raw DESC NULLS LAST, f.smart_241_normalized DESC NULLS LAST, f.smart_241_raw DESC NULLS LAST, f.smart_242_normalized DESC NULLS LAST, f.smart_242_raw DESC NULLS LAST) AS last_rank,
         row_number() OVER (PARTITION BY f.serial_number, f.model
                            ORDER BY md5(concat_ws('|', '42', f.serial_number, f.model, CAST(f.date AS VARCHAR))), f.date, f.ingested_at) AS sample_rank
  FROM f JOIN drv d ON f.serial_number = d.serial_number AND f.model IS NOT DISTINCT FROM d.model
),
examples AS (
  SELECT part AS side, serial_number, model, date, CAST(label AS INTEGER) AS label, [CAST(smart_1_normalized AS DOUBLE), CAST(smart_1_raw AS DOUBLE), CAST(smart_3_normalized AS DOUBLE), CAST(smart_3_raw AS DOUBLE), CAST(smart_5_normalized AS DOUBLE), CAST(smart_5_raw AS DOUBLE), CAST(smart_7_normalized AS DOUBLE), CAST(smart_7_raw AS DOUBLE), CAST(smart_9_normalized AS DOUBLE), CAST(smart_9_raw AS DOUBLE), CAST(smart_194_normalized AS DOUBLE), CAST(smart_194_raw AS DOUBLE), CAST(smart_197_normalized AS DOUBLE), CAST(smart_197_raw AS DOUBLE)] AS features
  FROM ranked
  WHERE (part = 'train' AND ((label = 0 AND sample_rank <= 4) OR (label = 1 AND last_rank <= 10)))
     OR (part = 'test' AND (label = 0 OR (label = 1 AND last_rank <= 10)))
),
j AS (
  SELECT e.label, e.model, c.center, c.scale, c.gamma, c.bias, c.support,
         list_transform(c.features, lambda n: e.features[list_position(['smart_1_normalized', 'smart_1_raw', 'smart_3_normalized', 'smart_3_raw', 'smart_5_normalized', 'smart_5_raw', 'smart_7_normalized', 'smart_7_raw', 'smart_9_normalized', 'smart_9_raw', 'smart_194_normalized', 'smart_194_raw', 'smart_197_normalized', 'smart_197_raw'], n)]) AS x
  FROM examples e JOIN svm_classifiers c ON c.scope = 'model' AND c.model = e.model
  WHERE e.side = 'test'
),
z AS (SELECT *, CASE WHEN center IS NULL THEN x WHEN scale IS NULL THEN NULL ELSE list_transform(range(1, len(x) + 1), lambda i: (x[i] - center[i]) / scale[i]) END AS z FROM j),
s AS (SELECT model, label, CASE WHEN CASE WHEN z IS NULL THEN NULL ELSE bias + COALESCE(list_sum(list_transform(support, lambda s: s.coef * exp(-gamma * list_sum(list_transform(range(1, len(z) + 1), lambda i: (s.vector[i] - z[i]) * (s.vector[i] - z[i])))))), 0) END > 0 THEN 1 ELSE 0 END AS prediction FROM z)
SELECT model,
       CAST(COUNT(CASE WHEN label = 1 AND prediction = 1 THEN 1 END) AS BIGINT) AS tp,
       CAST(COUNT(CASE WHEN label = 1 THEN 1 END) AS BIGINT) AS n_failed,
       CAST(COUNT(CASE WHEN label = 0 AND prediction = 1 THEN 1 END) AS BIGINT) AS fp,
       CAST(COUNT(CASE WHEN label = 0 THEN 1 END) AS BIGINT) AS n_good
FROM s GROUP BY model
