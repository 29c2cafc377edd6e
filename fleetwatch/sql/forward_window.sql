SELECT serial_number, model, date, COALESCE(failure, 0) AS failure FROM drive_days WHERE date BETWEEN DATE '2025-02-15' AND DATE '2025-02-22'
