WITH f AS (SELECT serial_number, model, date, COALESCE(failure, 0) AS failure FROM drive_days),
cal AS (SELECT DISTINCT date AS day FROM f),
eligible AS (SELECT c.day FROM cal c WHERE EXISTS (SELECT 1 FROM f t WHERE t.date >= c.day - 7 AND t.date < c.day)),
lab AS (
  SELECT a.date AS day,
         (SELECT MAX(b.failure) FROM f b WHERE a.serial_number = b.serial_number AND a.model IS NOT DISTINCT FROM b.model AND b.date BETWEEN a.date AND a.date + 7) AS label
  FROM f a
)
SELECT day, CAST(COUNT(CASE WHEN label = 1 THEN 1 END) AS BIGINT) AS n_failed,
       CAST(COUNT(CASE WHEN label = 0 THEN 1 END) AS BIGINT) AS n_good
FROM lab JOIN eligible USING (day) GROUP BY day
