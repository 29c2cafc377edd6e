SELECT serial_number, model, label, CASE WHEN CAST('0x' || substr(md5(concat_ws('|', '42', serial_number, model)), 1, 8) AS BIGINT) / 4294967296.0 < 0.7 THEN 'train' ELSE 'test' END AS part
FROM (SELECT serial_number, model, CAST(MAX(COALESCE(failure, 0)) AS INTEGER) AS label FROM drive_days GROUP BY serial_number, model)
WHERE label IN (0, 1)
