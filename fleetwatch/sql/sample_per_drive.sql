SELECT serial_number, model, date, ingested_at, failure FROM (
  SELECT *, row_number() OVER (PARTITION BY serial_number, model
            ORDER BY md5(concat_ws('|', '42', serial_number, model, CAST(date AS VARCHAR))), date, ingested_at) AS r
  FROM drive_days
) WHERE r <= 4
