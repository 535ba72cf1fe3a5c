SELECT * EXCLUDE (delivery_no, _rejection_reason), delivery_no
FROM judged_prescriptions WHERE _rejection_reason IS NULL
QUALIFY delivery_no = min(delivery_no) OVER (PARTITION BY pde_id)
