SELECT serial_number, model, date, ingested_at, failure,
       CAST(row_number() OVER (PARTITION BY serial_number, model ORDER BY date NULLS FIRST, ingested_at NULLS FIRST, failure NULLS FIRST, smart_1_normalized NULLS FIRST, smart_1_raw NULLS FIRST, smart_3_normalized NULLS FIRST, smart_3_raw NULLS FIRST, smart_4_normalized NULLS FIRST, smart_4_raw NULLS FIRST, smart_5_normalized NULLS FIRST, smart_5_raw NULLS FIRST, smart_7_normalized NULLS FIRST, smart_7_raw NULLS FIRST, smart_9_normalized NULLS FIRST, smart_9_raw NULLS FIRST, smart_12_normalized NULLS FIRST, smart_12_raw NULLS FIRST, smart_187_normalized NULLS FIRST, smart_187_raw NULLS FIRST, smart_188_normalized NULLS FIRST, smart_188_raw NULLS FIRST, smart_193_normalized NULLS FIRST, smart_193_raw NULLS FIRST, smart_194_normalized NULLS FIRST, smart_194_raw NULLS FIRST, smart_197_normalized NULLS FIRST, smart_197_raw NULLS FIRST, smart_198_normalized NULLS FIRST, smart_198_raw NULLS FIRST, smart_199_normalized NULLS FIRST, smart_199_raw NULLS FIRST, smart_241_normalized NULLS FIRST, smart_241_raw NULLS FIRST, smart_242_normalized NULLS FIRST, smart_242_raw NULLS FIRST) AS BIGINT) AS seq
FROM drive_days
