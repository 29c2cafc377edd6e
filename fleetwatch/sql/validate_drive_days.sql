SELECT serial_number, model, date, ingested_at, rule FROM (
  SELECT *, CASE
    WHEN failure IS NULL OR failure NOT IN (0, 1) THEN 'failure'
    WHEN model IS NULL THEN 'model'
    WHEN ingested_at < CAST(date + 1 AS TIMESTAMP) THEN 'ingested'
    WHEN capacity_bytes IS NULL OR capacity_bytes <= 0 THEN 'capacity'
    WHEN COALESCE(smart_1_normalized < 0 OR smart_1_normalized > 255 OR smart_3_normalized < 0 OR smart_3_normalized > 255 OR smart_4_normalized < 0 OR smart_4_normalized > 255 OR smart_5_normalized < 0 OR smart_5_normalized > 255 OR smart_7_normalized < 0 OR smart_7_normalized > 255 OR smart_9_normalized < 0 OR smart_9_normalized > 255 OR smart_12_normalized < 0 OR smart_12_normalized > 255 OR smart_187_normalized < 0 OR smart_187_normalized > 255 OR smart_188_normalized < 0 OR smart_188_normalized > 255 OR smart_193_normalized < 0 OR smart_193_normalized > 255 OR smart_194_normalized < 0 OR smart_194_normalized > 255 OR smart_197_normalized < 0 OR smart_197_normalized > 255 OR smart_198_normalized < 0 OR smart_198_normalized > 255 OR smart_199_normalized < 0 OR smart_199_normalized > 255 OR smart_241_normalized < 0 OR smart_241_normalized > 255 OR smart_242_normalized < 0 OR smart_242_normalized > 255, FALSE) THEN 'normalized'
    WHEN COALESCE(smart_1_raw < 0 OR smart_3_raw < 0 OR smart_4_raw < 0 OR smart_5_raw < 0 OR smart_7_raw < 0 OR smart_9_raw < 0 OR smart_12_raw < 0 OR smart_187_raw < 0 OR smart_188_raw < 0 OR smart_193_raw < 0 OR smart_194_raw < 0 OR smart_197_raw < 0 OR smart_198_raw < 0 OR smart_199_raw < 0 OR smart_241_raw < 0 OR smart_242_raw < 0, FALSE) THEN 'raw'
  END AS rule FROM drive_days
) WHERE rule IS NOT NULL
