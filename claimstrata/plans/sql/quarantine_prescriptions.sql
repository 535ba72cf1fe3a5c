SELECT * EXCLUDE (delivery_no), 'staging.prescription_drug_events' AS _source_table
FROM judged_prescriptions WHERE delivery_no = 1 AND _rejection_reason IS NOT NULL
