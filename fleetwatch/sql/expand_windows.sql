WITH cal AS (SELECT DISTINCT date AS day FROM drive_days),
rows AS (SELECT serial_number, model, date, COALESCE(failure, 0) AS failure FROM drive_days),
win AS (SELECT c.day, r.serial_number, r.model, r.date, r.failure FROM cal c JOIN rows r ON r.date >= c.day - 7 AND r.date < c.day)
SELECT day, serial_number, model, date, failure FROM win
