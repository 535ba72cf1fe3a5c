SELECT year(srvc_dt)::SMALLINT AS year, count(*) AS fill_count,
    sum(tot_rx_cst_amt)::DECIMAL(18, 2) AS total_cost, count(beneficiary_id) AS missing_ndc,
    sum(if(beneficiary_id IS NULL, 0, tot_rx_cst_amt))::DECIMAL(18, 2) AS missing_ndc_cost
FROM silver_prescriptions LEFT JOIN dim_beneficiary ON beneficiary_id = desynpuf_id
WHERE ndc IS NULL GROUP BY ALL
