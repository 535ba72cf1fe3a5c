SELECT *, 'staging.beneficiary_*' AS _source_table
FROM judged_beneficiary WHERE _rejection_reason IS NOT NULL
