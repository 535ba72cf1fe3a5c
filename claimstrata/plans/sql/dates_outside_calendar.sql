WITH days AS (
    SELECT table_name, coalesce(whole_row ->> 'clm_from_dt', whole_row ->> 'srvc_dt') AS raw_day,
        year(try_strptime(regexp_extract(raw_day, '^ *(\d{8}) *$', 1), '%Y%m%d')) AS year
    FROM hashed_rows
)
SELECT table_name, count(*) FILTER (WHERE year NOT BETWEEN 2008 AND 2010) AS row_count
FROM staging_columns LEFT JOIN days USING (table_name)
WHERE column_name IN ('clm_from_dt', 'srvc_dt') GROUP BY ALL
