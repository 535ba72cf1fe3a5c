SELECT table_name, sample_no, count(DISTINCT path) AS file_count, count(*) AS row_count,
    sum(width - list_count(fields))::BIGINT AS null_fields
FROM loaded_records GROUP BY ALL
