SELECT table_name, count(row_hash) AS row_count
FROM (SELECT DISTINCT table_name FROM staging_columns) LEFT JOIN hashed_rows USING (table_name)
GROUP BY ALL
