SELECT * EXCLUDE (_rejection_reason) FROM judged_outpatient WHERE _rejection_reason IS NULL
