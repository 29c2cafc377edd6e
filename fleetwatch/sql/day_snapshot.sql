SELECT date, serial_number, model, capacity_bytes, failure, smart_1_normalized, smart_1_raw, smart_3_normalized, smart_3_raw, smart_4_normalized, smart_4_raw, smart_5_normalized, smart_5_raw, smart_7_normalized, smart_7_raw, smart_9_normalized, smart_9_raw, smart_12_normalized, smart_12_raw, smart_187_normalized, smart_187_raw, smart_188_normalized, smart_188_raw, smart_193_normalized, smart_193_raw, smart_194_normalized, smart_194_raw, smart_197_normalized, smart_197_raw, smart_198_normalized, smart_198_raw, smart_199_normalized, smart_199_raw, smart_241_normalized, smart_241_raw, smart_242_normalized, smart_242_raw, ingested_at FROM drive_days WHERE date = DATE '2025-02-15'
