-- Every delivered line, split into fields if its quoting is sound, with the table its file names.
WITH names AS (
    SELECT table_name, count(*) AS width, n::INTEGER AS sample_no, half AS file_half,
        concat(table_name, '_sample_', n, half, '.csv') AS file_name
    FROM staging_columns, range(1, 21) samples(n), unnest(['', 'a', 'b']) halves(half)
    WHERE (half <> '') = (table_name = 'carrier_claims') GROUP BY ALL
)
SELECT path, line_no, table_name, width, sample_no, file_half,
    CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN
        list_transform(regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),', 1), lambda field:
            if(field LIKE '"%', replace(field[2:-2], '""', '"'), nullif(field, '')))
    END AS fields
FROM landing_lines LEFT JOIN names ON file_name = lower(split_part(path, '/', -1))
