WITH staged AS (
    SELECT path, count(*) AS records, sum(width - list_count(fields)) AS nulls,
        sum(length(array_to_string(fields, ''))) AS chars
    FROM loaded_records GROUP BY path
)
SELECT path, table_name, if(path ILIKE '%b.csv', 'append', 'replace') AS load_mode,
    if(status = 'ok', 'loaded', status) AS status, coalesce(records, 0) AS staged_rows,
    coalesce(nulls, 0)::BIGINT AS null_count, coalesce(chars, 0)::BIGINT AS char_count
FROM landing_file_check LEFT JOIN staged USING (path) WHERE table_name IS NOT NULL
