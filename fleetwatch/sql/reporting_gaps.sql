WITH d AS (SELECT DISTINCT serial_number, model, date FROM drive_days),
p AS (SELECT serial_number, model, lag(date) OVER (PARTITION BY serial_number, model ORDER BY date) AS gap_start, date AS gap_end FROM d)
SELECT serial_number, model, gap_start, gap_end, CAST(gap_end - gap_start - 1 AS INTEGER) AS missing_days
FROM p WHERE gap_end - gap_start > 1
