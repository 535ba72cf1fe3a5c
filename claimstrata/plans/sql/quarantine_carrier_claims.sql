SELECT *, 'staging.carrier_claims' AS _source_table
FROM judged_carrier WHERE _rejection_reason IS NOT NULL
