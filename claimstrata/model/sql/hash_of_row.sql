-- The hash of each distinct raw row.
SELECT DISTINCT whole_row, row_hash AS _row_hash FROM hashed_rows
