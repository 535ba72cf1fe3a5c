SELECT row_number() OVER (ORDER BY pde_id) AS pde_key, beneficiary_key,
    time_key AS service_date_key,
    beneficiary_id, pde_id, ndc, NULL::VARCHAR AS drug_name,
    srvc_dt AS service_date, srvc_dt AS fill_date, qty_dispensed AS quantity_dispensed, days_supply,
    tot_rx_cst_amt AS total_cost_amount, ptnt_pay_amt AS patient_cost_amount
FROM silver_prescriptions
JOIN dim_beneficiary ON beneficiary_id = desynpuf_id
LEFT JOIN dim_time ON full_date = srvc_dt
WHERE ndc IS NOT NULL
