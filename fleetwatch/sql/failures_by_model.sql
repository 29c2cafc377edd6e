WITH d AS (SELECT DISTINCT model, serial_number, date FROM drive_days),
drv AS (SELECT model, serial_number, MAX(CASE WHEN failure = 1 THEN 1 ELSE 0 END) AS f FROM drive_days GROUP BY model, serial_number),
dd AS (SELECT model, COUNT(*) AS drive_days FROM d GROUP BY model),
agg AS (SELECT model, COUNT(*) AS n_drives, CAST(SUM(f) AS BIGINT) AS n_failed_drives FROM drv GROUP BY model)
SELECT a.model, a.n_drives, a.n_failed_drives, dd.drive_days,
       100.0 * 365 * a.n_failed_drives / dd.drive_days AS annualized_failure_rate
FROM agg a JOIN dd ON a.model IS NOT DISTINCT FROM dd.model
