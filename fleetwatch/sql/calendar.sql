SELECT DISTINCT date AS day FROM drive_days ORDER BY day
