SELECT serial_number, model, date, ingested_at, failure, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY serial_number, model ORDER BY date DESC NULLS LAST, ingested_at DESC NULLS LAST, failure DESC NULLS LAST, smart_1_normalized DESC NULLS LAST, smart_1_raw DESC NULLS LAST, smart_3_normalized DESC NULLS LAST, smart_3_raw DESC NULLS LAST, smart_4_normalized DESC NULLS LAST, smart_4_raw DESC NULLS LAST, smart_5_normalized DESC NULLS LAST, smart_5_raw DESC NULLS LAST, smart_7_normalized DESC NULLS LAST, smart_7_raw DESC NULLS LAST, smart_9_normalized DESC NULLS LAST, smart_9_raw DESC NULLS LAST, smart_12_normalized DESC NULLS LAST, smart_12_raw DESC NULLS LAST, smart_187_normalized DESC NULLS LAST, smart_187_raw DESC NULLS LAST, smart_188_normalized DESC NULLS LAST, smart_188_raw DESC NULLS LAST, smart_193_normalized DESC NULLS LAST, smart_193_raw DESC NULLS LAST, smart_194_normalized DESC NULLS LAST, smart_194_raw DESC NULLS LAST, smart_197_normalized DESC NULLS LAST, smart_197_raw DESC NULLS LAST, smart_198_normalized DESC NULLS LAST, smart_198_raw DESC NULLS LAST, smart_199_normalized DESC NULLS LAST, smart_199_raw DESC NULLS LAST, smart_241_normalized DESC NULLS LAST, smart_241_raw DESC NULLS LAST, smart_242_normalized DESC NULLS LAST, smart_242_raw DESC NULLS LAST) AS rank FROM drive_days
) WHERE rank <= 10
