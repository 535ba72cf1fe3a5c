-- The records of the files that pass the check.
SELECT r.* FROM landed_records r JOIN landing_file_check USING (path)
WHERE status = 'ok' AND line_no > 1
