SELECT * EXCLUDE (_rejection_reason) FROM judged_carrier WHERE _rejection_reason IS NULL
