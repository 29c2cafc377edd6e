SELECT date, serial_number, model, failure, smart_1_normalized, smart_1_raw, smart_3_normalized, smart_3_raw, smart_5_normalized, smart_5_raw, smart_7_normalized, smart_7_raw, smart_9_normalized, smart_9_raw, smart_194_normalized, smart_194_raw, smart_197_normalized, smart_197_raw FROM drive_days
