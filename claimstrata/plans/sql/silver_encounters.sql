SELECT * EXCLUDE (_rejection_reason) FROM judged_encounters WHERE _rejection_reason IS NULL
