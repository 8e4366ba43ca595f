WITH issues AS (
    SELECT *, lag(issued_at) OVER (PARTITION BY file_month ORDER BY issued_at) AS previous
    FROM (SELECT DISTINCT file_month, issued_at FROM yellow_reissues)
), predecessors AS (
    SELECT r.* REPLACE (i.issued_at AS issued_at)
    FROM (SELECT * FROM yellow_reissues UNION ALL BY NAME SELECT * FROM yellow_trips) r
    JOIN issues i ON i.file_month = r.file_month AND i.previous IS NOT DISTINCT FROM r.issued_at
), sides AS (
    SELECT file_month, issued_at, 'before' AS side FROM predecessors
    UNION ALL
    SELECT file_month, issued_at, 'after' FROM yellow_reissues
    UNION ALL
    SELECT file_month, issued_at, 'both' FROM (SELECT * FROM predecessors INTERSECT ALL SELECT * FROM yellow_reissues)
)
SELECT file_month, issued_at, count(*) FILTER (side = 'before') AS rows_before,
       count(*) FILTER (side = 'after') AS rows_after, count(*) FILTER (side = 'both') AS unchanged,
       rows_before - unchanged AS removed, rows_after - unchanged AS added
FROM sides
GROUP BY file_month, issued_at
