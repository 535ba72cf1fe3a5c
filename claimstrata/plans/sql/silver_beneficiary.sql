SELECT * EXCLUDE (_rejection_reason) FROM judged_beneficiary WHERE _rejection_reason IS NULL
