SELECT * EXCLUDE (delivery_no, _rejection_reason)
FROM judged_prescriptions WHERE delivery_no = 1 AND _rejection_reason IS NULL
