SELECT table_name, row_text, row_hash FROM hashed_rows WHERE table_name NOT LIKE '%resent'
