WITH files AS (
    SELECT path, table_name, sample_no, count(*) FILTER (WHERE line_no > 1) AS record_count,
        count(*) FILTER (WHERE malformed) AS malformed_count,
        min(line_no) FILTER (WHERE malformed) AS first_malformed_line
    FROM (SELECT *, line_no > 1 AND len(fields) IS DISTINCT FROM width AS malformed
        FROM landed_records)
    GROUP BY ALL
)
SELECT path, if(malformed_count = 0, 'ok', 'refused') AS status, * EXCLUDE (path)
FROM files WHERE table_name IS NOT NULL
UNION ALL BY NAME SELECT path, 'ignored' AS status FROM files WHERE table_name IS NULL
