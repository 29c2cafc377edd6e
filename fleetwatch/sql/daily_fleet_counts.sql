WITH d AS (SELECT date, serial_number, model, MAX(CASE WHEN failure = 1 THEN 1 ELSE 0 END) AS f FROM drive_days GROUP BY date, serial_number, model)
SELECT date, COUNT(*) AS n_drives, CAST(SUM(f) AS BIGINT) AS n_failures FROM d GROUP BY date
