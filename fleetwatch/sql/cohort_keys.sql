SELECT serial_number, model, CASE WHEN label = 1 THEN 'failed' ELSE 'good' END AS cohort
FROM (SELECT serial_number, model, MAX(COALESCE(failure, 0)) AS label FROM drive_days GROUP BY serial_number, model)
WHERE label IN (0, 1)
