WITH failed AS (
  SELECT DISTINCT serial_number, model FROM drive_days GROUP BY serial_number, model HAVING MAX(COALESCE(failure, 0)) = 1
)
SELECT a.date, a.serial_number, a.model, a.capacity_bytes, a.failure, a.smart_1_normalized, a.smart_1_raw, a.smart_3_normalized, a.smart_3_raw, a.smart_4_normalized, a.smart_4_raw, a.smart_5_normalized, a.smart_5_raw, a.smart_7_normalized, a.smart_7_raw, a.smart_9_normalized, a.smart_9_raw, a.smart_12_normalized, a.smart_12_raw, a.smart_187_normalized, a.smart_187_raw, a.smart_188_normalized, a.smart_188_raw, a.smart_193_normalized, a.smart_193_raw, a.smart_194_normalized, a.smart_194_raw, a.smart_197_normalized, a.smart_197_raw, a.smart_198_normalized, a.smart_198_raw, a.smart_199_normalized, a.smart_199_raw, a.smart_241_normalized, a.smart_241_raw, a.smart_242_normalized, a.smart_242_raw, a.ingested_at FROM drive_days a
WHERE EXISTS (SELECT 1 FROM failed b WHERE a.serial_number = b.serial_number AND a.model IS NOT DISTINCT FROM b.model)
