WITH cells AS (
    SELECT *, CASE column_name
        WHEN 'segment' THEN try_cast(regexp_extract(value, '^ *([+-]?\d+) *$', 1)
            AS SMALLINT) IS NULL
        WHEN 'srvc_dt' THEN try_strptime(regexp_extract(value, '^ *(\d{8}) *$', 1),
            '%Y%m%d') IS NULL
        WHEN 'prod_srvc_id' THEN nullif(trim(value, ' '), '') IS NULL
        ELSE value IS NULL END AS is_missing
    FROM staged_cells
)
SELECT table_name, column_name, count(is_missing) AS row_count,
    count(is_missing) - count(value) AS null_count,
    count(*) FILTER (WHERE value SIMILAR TO ' *') AS blank_count,
    column_name IN ('desynpuf_id', 'clm_id', 'pde_id', 'segment', 'prod_srvc_id', 'srvc_dt')
        AS is_required,
    if(is_required, count(*) FILTER (WHERE is_missing), 0) AS violation_count
FROM staging_columns LEFT JOIN cells USING (table_name, column_name) GROUP BY 1, 2
