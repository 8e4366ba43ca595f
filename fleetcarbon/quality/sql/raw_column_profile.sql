WITH cells AS (
    SELECT 'yellow_trips' AS table_name, column_name, cell, 1 AS is_row
    FROM (SELECT COLUMNS(*)::VARCHAR FROM yellow_trips) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'yellow_trips', column_name, NULL, NULL FROM (DESCRIBE yellow_trips)
    UNION ALL
    SELECT 'green_trips', column_name, cell, 1
    FROM (SELECT COLUMNS(*)::VARCHAR FROM green_trips) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'green_trips', column_name, NULL, NULL FROM (DESCRIBE green_trips)
    UNION ALL
    SELECT 'yellow_archive', column_name, cell, 1
    FROM (SELECT COLUMNS(*)::VARCHAR FROM yellow_archive) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'yellow_archive', column_name, NULL, NULL FROM (DESCRIBE yellow_archive)
    UNION ALL
    SELECT 'green_archive', column_name, cell, 1
    FROM (SELECT COLUMNS(*)::VARCHAR FROM green_archive) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'green_archive', column_name, NULL, NULL FROM (DESCRIBE green_archive)
), typed AS (
    SELECT *,
           CASE WHEN column_name LIKE '%datetime' THEN cell::TIMESTAMP END AS moment,
           CASE WHEN column_name NOT LIKE '%datetime' AND column_name NOT LIKE '%flag' THEN cell::DOUBLE END AS number
    FROM cells
    WHERE column_name <> 'file_month'
)
SELECT table_name, column_name, count(is_row) AS row_count, count(is_row) - count(cell) AS null_count,
       count(DISTINCT CASE WHEN number = 0 THEN '0' ELSE cell END) AS distinct_count,
       min(number) AS min_number, max(number) AS max_number, min(moment) AS min_time, max(moment) AS max_time
FROM typed
GROUP BY ALL
