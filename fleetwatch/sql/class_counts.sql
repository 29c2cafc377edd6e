WITH cal AS (SELECT DISTINCT date AS day FROM drive_days),
rows AS (SELECT serial_number, model, date, COALESCE(failure, 0) AS failure FROM drive_days),
win AS (SELECT c.day, r.serial_number, r.model, r.date, r.failure FROM cal c JOIN rows r ON r.date >= c.day - 7 AND r.date < c.day),
lab AS (SELECT day, serial_number, model, MAX(failure) AS label FROM win GROUP BY day, serial_number, model)
SELECT w.day,
       CAST(COUNT(CASE WHEN l.label = 1 THEN 1 END) AS BIGINT) AS n_failed_rows,
       CAST(COUNT(CASE WHEN l.label = 0 THEN 1 END) AS BIGINT) AS n_good_rows
FROM win w JOIN lab l ON w.day = l.day AND w.serial_number = l.serial_number AND w.model IS NOT DISTINCT FROM l.model
GROUP BY w.day
