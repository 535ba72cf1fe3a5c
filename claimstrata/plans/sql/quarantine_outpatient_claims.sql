SELECT *, 'staging.outpatient_claims' AS _source_table
FROM judged_outpatient WHERE _rejection_reason IS NOT NULL
