SELECT path, table_name,
    CASE WHEN sample_no = 1 AND table_name SIMILAR TO '(beneficiary|inpatient).*' THEN 1
         WHEN sample_no <= 3 AND table_name <> 'hospital_encounters' THEN 2
         ELSE 3 END AS loaded_in_run,
    record_count AS staged_rows
FROM landing_file_check WHERE status = 'ok'
