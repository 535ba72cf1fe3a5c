WITH keys AS (
    SELECT table_name, whole_row,
        whole_row ->> CASE WHEN table_name LIKE 'bene%' THEN 'desynpuf_id'
                           WHEN table_name LIKE 'pres%'
                               THEN 'pde_id' ELSE 'clm_id' END AS record_id,
        if(table_name LIKE '%patient%', whole_row ->> 'segment', '1') AS raw_segment,
        try_cast(regexp_extract(raw_segment, '^ *([+-]?\d+) *$', 1) AS SMALLINT) AS segment
    FROM hashed_rows WHERE table_name NOT LIKE '%resent'
        AND (whole_row ->> 'desynpuf_id') IS NOT NULL
)
SELECT table_name, record_id, segment, count(*) AS copies, count(DISTINCT whole_row) AS versions
FROM keys WHERE record_id IS NOT NULL AND segment IS NOT NULL GROUP BY ALL HAVING copies > 1
