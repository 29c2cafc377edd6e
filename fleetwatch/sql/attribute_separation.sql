WITH filled AS (SELECT serial_number, model, date, COALESCE(failure, 0) AS failure, COALESCE(COLUMNS('smart_.*'), 0) FROM drive_days),
labelled AS (
  SELECT *, MAX(failure) OVER (PARTITION BY serial_number, model ORDER BY date RANGE BETWEEN CURRENT ROW AND INTERVAL 7 DAYS FOLLOWING) AS label
  FROM filled),
readings AS (UNPIVOT labelled ON COLUMNS('smart_.*') INTO NAME attribute VALUE v),
ranked AS (
  SELECT model, attribute, label,
         RANK() OVER (PARTITION BY model, attribute ORDER BY v) + (COUNT(*) OVER (PARTITION BY model, attribute, v) - 1) / 2.0 AS place
  FROM readings),
summed AS (
  SELECT model, attribute, SUM(label) AS n_failed, COUNT(*) - SUM(label) AS n_good, SUM(CAST(CASE WHEN label = 1 THEN place END AS DOUBLE)) AS places
  FROM ranked GROUP BY ALL)
SELECT model, attribute, CAST(n_failed AS BIGINT) AS n_failed, CAST(n_good AS BIGINT) AS n_good,
       (places - n_failed * (n_failed + 1) / 2.0) / (CAST(n_failed AS DOUBLE) * n_good) AS separation
FROM summed WHERE n_failed > 0 AND n_good > 0
