SELECT model, COUNT(*) AS n_rows, COUNT(DISTINCT serial_number) AS n_drives
FROM drive_days d
WHERE NOT EXISTS (SELECT 1 FROM drive_models m WHERE m.model = d.model)
GROUP BY model
