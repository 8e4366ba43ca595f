WITH split AS (
    SELECT file_name, line_no,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),)+') AS well_formed,
           [nullif(trim(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, ' '), '')
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)] AS fields
    FROM emission_csv_lines
    WHERE trim(line_text, ' ') <> ''
), headers AS (
    SELECT * REPLACE ([lower(f) FOR f IN fields] AS fields) FROM split
    QUALIFY line_no = min(line_no) OVER (PARTITION BY file_name)
), parsed AS (
    SELECT s.file_name, s.line_no, s.well_formed AND h.well_formed AND len(s.fields) = len(h.fields) AS fits,
           CASE WHEN fits THEN s.fields[list_position(h.fields, 'vehicle_type')] END AS vehicle_type,
           s.fields[list_position(h.fields, 'co2_grams_per_mile')] AS digits,
           CASE WHEN fits AND regexp_full_match(digits, '[0-9]{1,9}') THEN digits::BIGINT END AS co2_grams_per_mile
    FROM split s
    JOIN headers h ON h.file_name = s.file_name AND h.line_no < s.line_no
)
SELECT file_name, line_no, vehicle_type, co2_grams_per_mile,
       CASE WHEN NOT fits THEN 'malformed' WHEN vehicle_type IS NULL THEN 'no_type'
            WHEN co2_grams_per_mile IS NULL THEN 'bad_factor'
            WHEN count(co2_grams_per_mile) OVER (PARTITION BY file_name, vehicle_type) > 1 THEN 'repeated_type'
            ELSE 'ok'
       END AS status
FROM parsed
