SELECT date, COUNT(*) AS n_rows,
       CAST(SUM(CASE WHEN CAST(ingested_at AS DATE) - date - 1 >= 1 THEN 1 ELSE 0 END) AS BIGINT) AS n_late,
       CAST(MAX(CAST(ingested_at AS DATE) - date - 1) AS INTEGER) AS max_delay_days
FROM drive_days GROUP BY date
