SELECT * EXCLUDE (delivery_no), 'staging.inpatient_claims' AS _source_table
FROM judged_inpatient WHERE delivery_no = 1 AND _rejection_reason IS NOT NULL
