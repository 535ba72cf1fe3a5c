SELECT table_name, column_name, count(path) AS row_count,
    count(path) - count(fields[position]) AS null_count,
    coalesce(sum(length(fields[position])), 0)::BIGINT AS char_count
FROM staging_columns LEFT JOIN loaded_records USING (table_name) GROUP BY ALL
