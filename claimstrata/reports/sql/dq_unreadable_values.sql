WITH distinct_values AS (
    SELECT table_name, column_name, trim(value, ' ') AS bad_value, count(*) AS row_count
    FROM staged_cells WHERE bad_value <> '' GROUP BY ALL
)
SELECT table_name, column_name, bad_value,
    CASE WHEN column_name SIMILAR TO '.*_dt'
         THEN if(try_strptime(regexp_extract(bad_value, '^\d{8}$'), '%Y%m%d') IS NULL,
             'unreadable', NULL)
         WHEN column_name IN ('date_of_admission', 'discharge_date')
         THEN if(try_cast(regexp_extract(bad_value, '^\d{4}-\d\d-\d\d$') AS DATE) IS NULL,
             'unreadable', NULL)
         WHEN column_name
             SIMILAR TO 'segment|age|room_number|.*(_mons|_cnt)|(sp_state|bene_county|plan|days)_.*'
         THEN if(try_cast(regexp_extract(bad_value, '^[+-]?\d+$') AS SMALLINT) IS NULL,
             'unreadable', NULL)
         WHEN column_name NOT SIMILAR TO '.*_(amt?(_\d+)?|amount|ip|op|car)|qty_.*' THEN NULL
         WHEN bad_value NOT SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *' THEN 'unreadable'
         WHEN try_cast(bad_value AS DECIMAL(12, 2)) IS NULL THEN 'oversized'
         WHEN column_name LIKE 'qty%' AND try_cast(bad_value AS DECIMAL(8, 2)) IS NULL
             THEN 'oversized'
    END AS problem,
    row_count
FROM distinct_values WHERE problem IS NOT NULL
