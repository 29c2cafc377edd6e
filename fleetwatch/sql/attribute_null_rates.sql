SELECT model, column_name, n_rows, n_null, n_null / n_rows AS null_share FROM (
SELECT model, 'smart_1_normalized' AS column_name, COUNT(*) AS n_rows, CAST(COUNT(*) - COUNT(smart_1_normalized) AS BIGINT) AS n_null FROM drive_days GROUP BY model
UNION ALL SELECT model, 'smart_1_raw' AS column_name, COUNT(*) AS n_rows, CAST(COUNT(*) - COUNT(smart_1_raw) AS BIGINT) AS n_null FROM drive_days GROUP BY model
UNION ALL SELECT model, 'smart_3_normalized' AS column_name, COUNT(*) AS n_rows, CAST(COUNT(*) - COUNT(smart_3_normalized) AS BIGINT) AS n_null FROM drive_days GROUP BY model
UNION ALL SELECT model, 'smart_3_raw' AS column_name, COUNT(*) AS n_rows, CAST(COUNT(*) - COUNT(smart_3_raw) AS BIGINT) AS n_null FROM drive_days GROUP BY model
UNION ALL SELECT model, 'smart_4_normalized' AS column_name, COUNT(*) AS n_rows, CAST(COUNT(*) - COUNT(smart_4_normalized) AS BIGINT) AS n_null FROM drive_days GROUP BY model
UNION ALL SELECT model, 'smart_4_raw' AS column_name, COUNT(*) AS n_rows, CAST(COUNT(*) - COUNT(smart_4_raw) AS BIGINT) AS n_null FROM drive_days GROUP BY model
UNION ALL SELECT model, 'smart_5_normalized' AS column_name, COUNT(*) AS n_rows, CAST(COUNT(*) - COUNT(smart_5_normalized) AS BIGINT) AS n_null FROM drive_days GROUP BY model
UNION ALL SELECT model, 'smart_5_raw' AS column_name, COUNT(*) AS n_rows, CAST(COUNT(*) - COUNT(smart_5_raw) AS BIGINT) AS n_null FROM drive_days GROUP BY model
UNION ALL SELECT model, 'smart_7_normalized' AS column_name, COUNT(*) AS n_rows, CAST(COUNT(*) - COUNT(smart_7_normalized) AS BIGINT) AS n_null FROM drive_days GROUP BY model
UNION ALL SELECT model, 'smart_7_raw' AS column_name, COUNT(*) AS n_rows, CAST(COUNT(*) - COUNT(smart_7_raw) AS BIGINT) AS n_null FROM drive_days GROUP BY model
UNION ALL SELECT model, 'smart_9_normalized' AS column_name, COUNT(*) AS n_rows, CAST(COUNT(*) - COUNT(smart_9_normalized) AS BIGINT) AS n_null FROM drive_days GROUP BY model
UNION ALL SELECT model, 'smart_9_raw' AS column_name, COUNT(*) AS n_rows, CAST(COUNT(*) - COUNT(smart_9_raw) AS BIGINT) AS n_null FROM drive_days GROUP BY model
UNION ALL SELECT model, 'smart_12_normalized' AS column_name, COUNT(*) AS n_rows, CAST(COUNT(*) - COUNT(smart_12_normalized) AS BIGINT) AS n_null FROM drive_days GROUP BY model
UNION ALL SELECT model, 'smart_12_raw' AS column_name, COUNT(*) AS n_rows, CAST(COUNT(*) - COUNT(smart_12_raw) AS BIGINT) AS n_null FROM drive_days GROUP BY model
UNION ALL SELECT model, 'smart_187_normalized' AS column_name, COUNT(*) AS n_rows, CAST(COUNT(*) - COUNT(smart_187_normalized) AS BIGINT) AS n_null FROM drive_days GROUP BY model
UNION ALL SELECT model, 'smart_187_raw' AS column_name, COUNT(*) AS n_rows, CAST(COUNT(*) - COUNT(smart_187_raw) AS BIGINT) AS n_null FROM drive_days GROUP BY model
UNION ALL SELECT model, 'smart_188_normalized' AS column_name, COUNT(*) AS n_rows, CAST(COUNT(*) - COUNT(smart_188_normalized) AS BIGINT) AS n_null FROM drive_days GROUP BY model
UNION ALL SELECT model, 'smart_188_raw' AS column_name, COUNT(*) AS n_rows, CAST(COUNT(*) - COUNT(smart_188_raw) AS BIGINT) AS n_null FROM drive_days GROUP BY model
UNION ALL SELECT model, 'smart_193_normalized' AS column_name, COUNT(*) AS n_rows, CAST(COUNT(*) - COUNT(smart_193_normalized) AS BIGINT) AS n_null FROM drive_days GROUP BY model
UNION ALL SELECT model, 'smart_193_raw' AS column_name, COUNT(*) AS n_rows, CAST(COUNT(*) - COUNT(smart_193_raw) AS BIGINT) AS n_null FROM drive_days GROUP BY model
UNION ALL SELECT model, 'smart_194_normalized' AS column_name, COUNT(*) AS n_rows, CAST(COUNT(*) - COUNT(smart_194_normalized) AS BIGINT) AS n_null FROM drive_days GROUP BY model
UNION ALL SELECT model, 'smart_194_raw' AS column_name, COUNT(*) AS n_rows, CAST(COUNT(*) - COUNT(smart_194_raw) AS BIGINT) AS n_null FROM drive_days GROUP BY model
UNION ALL SELECT model, 'smart_197_normalized' AS column_name, COUNT(*) AS n_rows, CAST(COUNT(*) - COUNT(smart_197_normalized) AS BIGINT) AS n_null FROM drive_days GROUP BY model
UNION ALL SELECT model, 'smart_197_raw' AS column_name, COUNT(*) AS n_rows, CAST(COUNT(*) - COUNT(smart_197_raw) AS BIGINT) AS n_null FROM drive_days GROUP BY model
UNION ALL SELECT model, 'smart_198_normalized' AS column_name, COUNT(*) AS n_rows, CAST(COUNT(*) - COUNT(smart_198_normalized) AS BIGINT) AS n_null FROM drive_days GROUP BY model
UNION ALL SELECT model, 'smart_198_raw' AS column_name, COUNT(*) AS n_rows, CAST(COUNT(*) - COUNT(smart_198_raw) AS BIGINT) AS n_null FROM drive_days GROUP BY model
UNION ALL SELECT model, 'smart_199_normalized' AS column_name, COUNT(*) AS n_rows, CAST(COUNT(*) - COUNT(smart_199_normalized) AS BIGINT) AS n_null FROM drive_days GROUP BY model
UNION ALL SELECT model, 'smart_199_raw' AS column_name, COUNT(*) AS n_rows, CAST(COUNT(*) - COUNT(smart_199_raw) AS BIGINT) AS n_null FROM drive_days GROUP BY model
UNION ALL SELECT model, 'smart_241_normalized' AS column_name, COUNT(*) AS n_rows, CAST(COUNT(*) - COUNT(smart_241_normalized) AS BIGINT) AS n_null FROM drive_days GROUP BY model
UNION ALL SELECT model, 'smart_241_raw' AS column_name, COUNT(*) AS n_rows, CAST(COUNT(*) - COUNT(smart_241_raw) AS BIGINT) AS n_null FROM drive_days GROUP BY model
UNION ALL SELECT model, 'smart_242_normalized' AS column_name, COUNT(*) AS n_rows, CAST(COUNT(*) - COUNT(smart_242_normalized) AS BIGINT) AS n_null FROM drive_days GROUP BY model
UNION ALL SELECT model, 'smart_242_raw' AS column_name, COUNT(*) AS n_rows, CAST(COUNT(*) - COUNT(smart_242_raw) AS BIGINT) AS n_null FROM drive_days GROUP BY model
)
