SELECT * EXCLUDE (delivery_no, _rejection_reason)
FROM judged_inpatient WHERE delivery_no = 1 AND _rejection_reason IS NULL
