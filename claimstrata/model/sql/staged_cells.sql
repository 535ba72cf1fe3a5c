-- Every value of every staging table, nulls included.
SELECT table_name, cell.key AS column_name, cell.value AS value
FROM (
    SELECT table_name, unnest(map_entries(whole_row::MAP(VARCHAR, VARCHAR))) AS cell
    FROM hashed_rows WHERE table_name NOT LIKE '%resent'
)
WHERE cell.key <> 'year'
