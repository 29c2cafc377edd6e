WITH fd AS (
  SELECT serial_number, model, MIN(CASE WHEN failure = 1 THEN date END) AS failure_date
  FROM drive_days GROUP BY serial_number, model
)
SELECT a.serial_number, a.model, MIN(a.date) AS first_date, MAX(a.date) AS last_date,
       COUNT(*) AS n_records, COUNT(DISTINCT a.date) AS n_dates, ANY_VALUE(b.failure_date) AS failure_date,
       CAST(COALESCE(SUM(CASE WHEN a.date > b.failure_date THEN 1 ELSE 0 END), 0) AS BIGINT) AS records_after_failure,
       CAST(MAX(CASE WHEN a.failure = 1 THEN 1 ELSE 0 END) AS INTEGER) AS failed
FROM drive_days a JOIN fd b ON a.serial_number = b.serial_number AND a.model IS NOT DISTINCT FROM b.model
GROUP BY a.serial_number, a.model
