WITH f AS (SELECT serial_number, model, date, COALESCE(failure, 0) AS failure FROM drive_days)
SELECT a.serial_number, a.model, a.date, a.failure,
       CAST((SELECT MAX(b.failure) FROM f b WHERE a.serial_number = b.serial_number AND a.model IS NOT DISTINCT FROM b.model AND b.date BETWEEN a.date AND a.date + 7) AS INTEGER) AS label
FROM f a
