SELECT *, 'staging.hospital_encounters' AS _source_table
FROM judged_encounters WHERE _rejection_reason IS NOT NULL
