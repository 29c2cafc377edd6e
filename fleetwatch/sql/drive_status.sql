SELECT serial_number, model, CAST(MAX(COALESCE(failure, 0)) AS INTEGER) AS label FROM drive_days GROUP BY serial_number, model
