SELECT DISTINCT serial_number, model FROM drive_days
