WITH l AS (
  SELECT file_name, line_no, line,
         regexp_replace(regexp_replace(line, '^' || chr(65279), ''), chr(13) || '$', '') AS t
  FROM report_lines
),
h AS (SELECT file_name, list_transform(string_split(t, ','), lambda f: regexp_replace(trim(f), '^"(.*)"$', '\1')) AS hdr FROM l WHERE line_no = 1),
d AS (
  SELECT l.file_name, l.line_no, l.line, list_transform(string_split(l.t, ','), lambda f: regexp_replace(trim(f), '^"(.*)"$', '\1')) AS f, h.hdr
  FROM l LEFT JOIN h ON l.file_name = h.file_name
  WHERE l.line_no > 1 AND l.t <> ''
),
v AS (
  SELECT file_name, line_no, line, f, hdr,
         NULLIF(CASE WHEN list_position(hdr, 'date') > 0 THEN f[list_position(hdr, 'date')] END, '') AS v_date,
         NULLIF(CASE WHEN list_position(hdr, 'serial_number') > 0 THEN f[list_position(hdr, 'serial_number')] END, '') AS v_serial_number,
         NULLIF(CASE WHEN list_position(hdr, 'model') > 0 THEN f[list_position(hdr, 'model')] END, '') AS v_model,
         NULLIF(CASE WHEN list_position(hdr, 'capacity_bytes') > 0 THEN f[list_position(hdr, 'capacity_bytes')] END, '') AS v_capacity_bytes,
         NULLIF(CASE WHEN list_position(hdr, 'failure') > 0 THEN f[list_position(hdr, 'failure')] END, '') AS v_failure,
         NULLIF(CASE WHEN list_position(hdr, 'smart_1_normalized') > 0 THEN f[list_position(hdr, 'smart_1_normalized')] END, '') AS v_smart_1_normalized,
         NULLIF(CASE WHEN list_position(hdr, 'smart_1_raw') > 0 THEN f[list_position(hdr, 'smart_1_raw')] END, '') AS v_smart_1_raw,
         NULLIF(CASE WHEN list_position(hdr, 'smart_3_normalized') > 0 THEN f[list_position(hdr, 'smart_3_normalized')] END, '') AS v_smart_3_normalized,
         NULLIF(CASE WHEN list_position(hdr, 'smart_3_raw') > 0 THEN f[list_position(hdr, 'smart_3_raw')] END, '') AS v_smart_3_raw,
         NULLIF(CASE WHEN list_position(hdr, 'smart_4_normalized') > 0 THEN f[list_position(hdr, 'smart_4_normalized')] END, '') AS v_smart_4_normalized,
         NULLIF(CASE WHEN list_position(hdr, 'smart_4_raw') > 0 THEN f[list_position(hdr, 'smart_4_raw')] END, '') AS v_smart_4_raw,
         NULLIF(CASE WHEN list_position(hdr, 'smart_5_normalized') > 0 THEN f[list_position(hdr, 'smart_5_normalized')] END, '') AS v_smart_5_normalized,
         NULLIF(CASE WHEN list_position(hdr, 'smart_5_raw') > 0 THEN f[list_position(hdr, 'smart_5_raw')] END, '') AS v_smart_5_raw,
         NULLIF(CASE WHEN list_position(hdr, 'smart_7_normalized') > 0 THEN f[list_position(hdr, 'smart_7_normalized')] END, '') AS v_smart_7_normalized,
         NULLIF(CASE WHEN list_position(hdr, 'smart_7_raw') > 0 THEN f[list_position(hdr, 'smart_7_raw')] END, '') AS v_smart_7_raw,
         NULLIF(CASE WHEN list_position(hdr, 'smart_9_normalized') > 0 THEN f[list_position(hdr, 'smart_9_normalized')] END, '') AS v_smart_9_normalized,
         NULLIF(CASE WHEN list_position(hdr, 'smart_9_raw') > 0 THEN f[list_position(hdr, 'smart_9_raw')] END, '') AS v_smart_9_raw,
         NULLIF(CASE WHEN list_position(hdr, 'smart_12_normalized') > 0 THEN f[list_position(hdr, 'smart_12_normalized')] END, '') AS v_smart_12_normalized,
         NULLIF(CASE WHEN list_position(hdr, 'smart_12_raw') > 0 THEN f[list_position(hdr, 'smart_12_raw')] END, '') AS v_smart_12_raw,
         NULLIF(CASE WHEN list_position(hdr, 'smart_187_normalized') > 0 THEN f[list_position(hdr, 'smart_187_normalized')] END, '') AS v_smart_187_normalized,
         NULLIF(CASE WHEN list_position(hdr, 'smart_187_raw') > 0 THEN f[list_position(hdr, 'smart_187_raw')] END, '') AS v_smart_187_raw,
         NULLIF(CASE WHEN list_position(hdr, 'smart_188_normalized') > 0 THEN f[list_position(hdr, 'smart_188_normalized')] END, '') AS v_smart_188_normalized,
         NULLIF(CASE WHEN list_position(hdr, 'smart_188_raw') > 0 THEN f[list_position(hdr, 'smart_188_raw')] END, '') AS v_smart_188_raw,
         NULLIF(CASE WHEN list_position(hdr, 'smart_193_normalized') > 0 THEN f[list_position(hdr, 'smart_193_normalized')] END, '') AS v_smart_193_normalized,
         NULLIF(CASE WHEN list_position(hdr, 'smart_193_raw') > 0 THEN f[list_position(hdr, 'smart_193_raw')] END, '') AS v_smart_193_raw,
         NULLIF(CASE WHEN list_position(hdr, 'smart_194_normalized') > 0 THEN f[list_position(hdr, 'smart_194_normalized')] END, '') AS v_smart_194_normalized,
         NULLIF(CASE WHEN list_position(hdr, 'smart_194_raw') > 0 THEN f[list_position(hdr, 'smart_194_raw')] END, '') AS v_smart_194_raw,
         NULLIF(CASE WHEN list_position(hdr, 'smart_197_normalized') > 0 THEN f[list_position(hdr, 'smart_197_normalized')] END, '') AS v_smart_197_normalized,
         NULLIF(CASE WHEN list_position(hdr, 'smart_197_raw') > 0 THEN f[list_position(hdr, 'smart_197_raw')] END, '') AS v_smart_197_raw,
         NULLIF(CASE WHEN list_position(hdr, 'smart_198_normalized') > 0 THEN f[list_position(hdr, 'smart_198_normalized')] END, '') AS v_smart_198_normalized,
         NULLIF(CASE WHEN list_position(hdr, 'smart_198_raw') > 0 THEN f[list_position(hdr, 'smart_198_raw')] END, '') AS v_smart_198_raw,
         NULLIF(CASE WHEN list_position(hdr, 'smart_199_normalized') > 0 THEN f[list_position(hdr, 'smart_199_normalized')] END, '') AS v_smart_199_normalized,
         NULLIF(CASE WHEN list_position(hdr, 'smart_199_raw') > 0 THEN f[list_position(hdr, 'smart_199_raw')] END, '') AS v_smart_199_raw,
         NULLIF(CASE WHEN list_position(hdr, 'smart_241_normalized') > 0 THEN f[list_position(hdr, 'smart_241_normalized')] END, '') AS v_smart_241_normalized,
         NULLIF(CASE WHEN list_position(hdr, 'smart_241_raw') > 0 THEN f[list_position(hdr, 'smart_241_raw')] END, '') AS v_smart_241_raw,
         NULLIF(CASE WHEN list_position(hdr, 'smart_242_normalized') > 0 THEN f[list_position(hdr, 'smart_242_normalized')] END, '') AS v_smart_242_normalized,
         NULLIF(CASE WHEN list_position(hdr, 'smart_242_raw') > 0 THEN f[list_position(hdr, 'smart_242_raw')] END, '') AS v_smart_242_raw
  FROM d
),
c AS (
  SELECT *, CASE
    WHEN hdr IS NULL OR NOT (list_contains(hdr, 'date') AND list_contains(hdr, 'serial_number')
                             AND list_contains(hdr, 'model') AND list_contains(hdr, 'failure')) THEN 'header'
    WHEN len(f) <> len(hdr) THEN 'fields'
    WHEN v_serial_number IS NULL THEN 'key'
    WHEN NOT COALESCE(regexp_full_match(v_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(v_date AS DATE) IS NOT NULL, FALSE) THEN 'date'
    WHEN NOT ((v_capacity_bytes IS NULL OR (regexp_full_match(v_capacity_bytes, '-?[0-9]+') AND TRY_CAST(v_capacity_bytes AS BIGINT) IS NOT NULL))
      AND (v_failure IS NULL OR (regexp_full_match(v_failure, '-?[0-9]+') AND TRY_CAST(v_failure AS INTEGER) IS NOT NULL))
      AND (v_smart_1_normalized IS NULL OR (regexp_full_match(v_smart_1_normalized, '-?[0-9]+') AND TRY_CAST(v_smart_1_normalized AS BIGINT) IS NOT NULL))
      AND (v_smart_1_raw IS NULL OR (regexp_full_match(v_smart_1_raw, '-?[0-9]+') AND TRY_CAST(v_smart_1_raw AS BIGINT) IS NOT NULL))
      AND (v_smart_3_normalized IS NULL OR (regexp_full_match(v_smart_3_normalized, '-?[0-9]+') AND TRY_CAST(v_smart_3_normalized AS BIGINT) IS NOT NULL))
      AND (v_smart_3_raw IS NULL OR (regexp_full_match(v_smart_3_raw, '-?[0-9]+') AND TRY_CAST(v_smart_3_raw AS BIGINT) IS NOT NULL))
      AND (v_smart_4_normalized IS NULL OR (regexp_full_match(v_smart_4_normalized, '-?[0-9]+') AND TRY_CAST(v_smart_4_normalized AS BIGINT) IS NOT NULL))
      AND (v_smart_4_raw IS NULL OR (regexp_full_match(v_smart_4_raw, '-?[0-9]+') AND TRY_CAST(v_smart_4_raw AS BIGINT) IS NOT NULL))
      AND (v_smart_5_normalized IS NULL OR (regexp_full_match(v_smart_5_normalized, '-?[0-9]+') AND TRY_CAST(v_smart_5_normalized AS BIGINT) IS NOT NULL))
      AND (v_smart_5_raw IS NULL OR (regexp_full_match(v_smart_5_raw, '-?[0-9]+') AND TRY_CAST(v_smart_5_raw AS BIGINT) IS NOT NULL))
      AND (v_smart_7_normalized IS NULL OR (regexp_full_match(v_smart_7_normalized, '-?[0-9]+') AND TRY_CAST(v_smart_7_normalized AS BIGINT) IS NOT NULL))
      AND (v_smart_7_raw IS NULL OR (regexp_full_match(v_smart_7_raw, '-?[0-9]+') AND TRY_CAST(v_smart_7_raw AS BIGINT) IS NOT NULL))
      AND (v_smart_9_normalized IS NULL OR (regexp_full_match(v_smart_9_normalized, '-?[0-9]+') AND TRY_CAST(v_smart_9_normalized AS BIGINT) IS NOT NULL))
      AND (v_smart_9_raw IS NULL OR (regexp_full_match(v_smart_9_raw, '-?[0-9]+') AND TRY_CAST(v_smart_9_raw AS BIGINT) IS NOT NULL))
      AND (v_smart_12_normalized IS NULL OR (regexp_full_match(v_smart_12_normalized, '-?[0-9]+') AND TRY_CAST(v_smart_12_normalized AS BIGINT) IS NOT NULL))
      AND (v_smart_12_raw IS NULL OR (regexp_full_match(v_smart_12_raw, '-?[0-9]+') AND TRY_CAST(v_smart_12_raw AS BIGINT) IS NOT NULL))
      AND (v_smart_187_normalized IS NULL OR (regexp_full_match(v_smart_187_normalized, '-?[0-9]+') AND TRY_CAST(v_smart_187_normalized AS BIGINT) IS NOT NULL))
      AND (v_smart_187_raw IS NULL OR (regexp_full_match(v_smart_187_raw, '-?[0-9]+') AND TRY_CAST(v_smart_187_raw AS BIGINT) IS NOT NULL))
      AND (v_smart_188_normalized IS NULL OR (regexp_full_match(v_smart_188_normalized, '-?[0-9]+') AND TRY_CAST(v_smart_188_normalized AS BIGINT) IS NOT NULL))
      AND (v_smart_188_raw IS NULL OR (regexp_full_match(v_smart_188_raw, '-?[0-9]+') AND TRY_CAST(v_smart_188_raw AS BIGINT) IS NOT NULL))
      AND (v_smart_193_normalized IS NULL OR (regexp_full_match(v_smart_193_normalized, '-?[0-9]+') AND TRY_CAST(v_smart_193_normalized AS BIGINT) IS NOT NULL))
      AND (v_smart_193_raw IS NULL OR (regexp_full_match(v_smart_193_raw, '-?[0-9]+') AND TRY_CAST(v_smart_193_raw AS BIGINT) IS NOT NULL))
      AND (v_smart_194_normalized IS NULL OR (regexp_full_match(v_smart_194_normalized, '-?[0-9]+') AND TRY_CAST(v_smart_194_normalized AS BIGINT) IS NOT NULL))
      AND (v_smart_194_raw IS NULL OR (regexp_full_match(v_smart_194_raw, '-?[0-9]+') AND TRY_CAST(v_smart_194_raw AS BIGINT) IS NOT NULL))
      AND (v_smart_197_normalized IS NULL OR (regexp_full_match(v_smart_197_normalized, '-?[0-9]+') AND TRY_CAST(v_smart_197_normalized AS BIGINT) IS NOT NULL))
      AND (v_smart_197_raw IS NULL OR (regexp_full_match(v_smart_197_raw, '-?[0-9]+') AND TRY_CAST(v_smart_197_raw AS BIGINT) IS NOT NULL))
      AND (v_smart_198_normalized IS NULL OR (regexp_full_match(v_smart_198_normalized, '-?[0-9]+') AND TRY_CAST(v_smart_198_normalized AS BIGINT) IS NOT NULL))
      AND (v_smart_198_raw IS NULL OR (regexp_full_match(v_smart_198_raw, '-?[0-9]+') AND TRY_CAST(v_smart_198_raw AS BIGINT) IS NOT NULL))
      AND (v_smart_199_normalized IS NULL OR (regexp_full_match(v_smart_199_normalized, '-?[0-9]+') AND TRY_CAST(v_smart_199_normalized AS BIGINT) IS NOT NULL))
      AND (v_smart_199_raw IS NULL OR (regexp_full_match(v_smart_199_raw, '-?[0-9]+') AND TRY_CAST(v_smart_199_raw AS BIGINT) IS NOT NULL))
      AND (v_smart_241_normalized IS NULL OR (regexp_full_match(v_smart_241_normalized, '-?[0-9]+') AND TRY_CAST(v_smart_241_normalized AS BIGINT) IS NOT NULL))
      AND (v_smart_241_raw IS NULL OR (regexp_full_match(v_smart_241_raw, '-?[0-9]+') AND TRY_CAST(v_smart_241_raw AS BIGINT) IS NOT NULL))
      AND (v_smart_242_normalized IS NULL OR (regexp_full_match(v_smart_242_normalized, '-?[0-9]+') AND TRY_CAST(v_smart_242_normalized AS BIGINT) IS NOT NULL))
      AND (v_smart_242_raw IS NULL OR (regexp_full_match(v_smart_242_raw, '-?[0-9]+') AND TRY_CAST(v_smart_242_raw AS BIGINT) IS NOT NULL))) THEN 'number'
  END AS reason
  FROM v
)
SELECT file_name, line_no, CAST(v_date AS DATE) AS date, v_serial_number AS serial_number, v_model AS model, CAST(v_capacity_bytes AS BIGINT) AS capacity_bytes, CAST(v_failure AS INTEGER) AS failure, CAST(v_smart_1_normalized AS BIGINT) AS smart_1_normalized, CAST(v_smart_1_raw AS BIGINT) AS smart_1_raw, CAST(v_smart_3_normalized AS BIGINT) AS smart_3_normalized, CAST(v_smart_3_raw AS BIGINT) AS smart_3_raw, CAST(v_smart_4_normalized AS BIGINT) AS smart_4_normalized, CAST(v_smart_4_raw AS BIGINT) AS smart_4_raw, CAST(v_smart_5_normalized AS BIGINT) AS smart_5_normalized, CAST(v_smart_5_raw AS BIGINT) AS smart_5_raw, CAST(v_smart_7_normalized AS BIGINT) AS smart_7_normalized, CAST(v_smart_7_raw AS BIGINT) AS smart_7_raw, CAST(v_smart_9_normalized AS BIGINT) AS smart_9_normalized, CAST(v_smart_9_raw AS BIGINT) AS smart_9_raw, CAST(v_smart_12_normalized AS BIGINT) AS smart_12_normalized, CAST(v_smart_12_raw AS BIGINT) AS smart_12_raw, CAST(v_smart_187_normalized AS BIGINT) AS smart_187_normalized, CAST(v_smart_187_raw AS BIGINT) AS smart_187_raw, CAST(v_smart_188_normalized AS BIGINT) AS smart_188_normalized, CAST(v_smart_188_raw AS BIGINT) AS smart_188_raw, CAST(v_smart_193_normalized AS BIGINT) AS smart_193_normalized, CAST(v_smart_193_raw AS BIGINT) AS smart_193_raw, CAST(v_smart_194_normalized AS BIGINT) AS smart_194_normalized, CAST(v_smart_194_raw AS BIGINT) AS smart_194_raw, CAST(v_smart_197_normalized AS BIGINT) AS smart_197_normalized, CAST(v_smart_197_raw AS BIGINT) AS smart_197_raw, CAST(v_smart_198_normalized AS BIGINT) AS smart_198_normalized, CAST(v_smart_198_raw AS BIGINT) AS smart_198_raw, CAST(v_smart_199_normalized AS BIGINT) AS smart_199_normalized, CAST(v_smart_199_raw AS BIGINT) AS smart_199_raw, CAST(v_smart_241_normalized AS BIGINT) AS smart_241_normalized, CAST(v_smart_241_raw AS BIGINT) AS smart_241_raw, CAST(v_smart_242_normalized AS BIGINT) AS smart_242_normalized, CAST(v_smart_242_raw AS BIGINT) AS smart_242_raw FROM c WHERE reason IS NULL
