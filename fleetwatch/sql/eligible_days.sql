WITH cal AS (SELECT DISTINCT date AS day FROM drive_days)
SELECT c.day FROM cal c WHERE EXISTS (SELECT 1 FROM drive_days t WHERE t.date >= c.day - 7 AND t.date < c.day)
