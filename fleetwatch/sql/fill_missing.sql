SELECT date, serial_number, model, COALESCE(capacity_bytes, 0) AS capacity_bytes, COALESCE(failure, 0) AS failure, COALESCE(smart_1_normalized, 0) AS smart_1_normalized, COALESCE(smart_1_raw, 0) AS smart_1_raw, COALESCE(smart_3_normalized, 0) AS smart_3_normalized, COALESCE(smart_3_raw, 0) AS smart_3_raw, COALESCE(smart_4_normalized, 0) AS smart_4_normalized, COALESCE(smart_4_raw, 0) AS smart_4_raw, COALESCE(smart_5_normalized, 0) AS smart_5_normalized, COALESCE(smart_5_raw, 0) AS smart_5_raw, COALESCE(smart_7_normalized, 0) AS smart_7_normalized, COALESCE(smart_7_raw, 0) AS smart_7_raw, COALESCE(smart_9_normalized, 0) AS smart_9_normalized, COALESCE(smart_9_raw, 0) AS smart_9_raw, COALESCE(smart_12_normalized, 0) AS smart_12_normalized, COALESCE(smart_12_raw, 0) AS smart_12_raw, COALESCE(smart_187_normalized, 0) AS smart_187_normalized, COALESCE(smart_187_raw, 0) AS smart_187_raw, COALESCE(smart_188_normalized, 0) AS smart_188_normalized, COALESCE(smart_188_raw, 0) AS smart_188_raw, COALESCE(smart_193_normalized, 0) AS smart_193_normalized, COALESCE(smart_193_raw, 0) AS smart_193_raw, COALESCE(smart_194_normalized, 0) AS smart_194_normalized, COALESCE(smart_194_raw, 0) AS smart_194_raw, COALESCE(smart_197_normalized, 0) AS smart_197_normalized, COALESCE(smart_197_raw, 0) AS smart_197_raw, COALESCE(smart_198_normalized, 0) AS smart_198_normalized, COALESCE(smart_198_raw, 0) AS smart_198_raw, COALESCE(smart_199_normalized, 0) AS smart_199_normalized, COALESCE(smart_199_raw, 0) AS smart_199_raw, COALESCE(smart_241_normalized, 0) AS smart_241_normalized, COALESCE(smart_241_raw, 0) AS smart_241_raw, COALESCE(smart_242_normalized, 0) AS smart_242_normalized, COALESCE(smart_242_raw, 0) AS smart_242_raw, ingested_at FROM drive_days
