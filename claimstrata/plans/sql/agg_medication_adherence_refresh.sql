SELECT beneficiary_id, ndc, NULL::VARCHAR AS drug_name, year(srvc_dt)::SMALLINT AS year,
    count(*) AS pde_count, coalesce(sum(days_supply), 0)::BIGINT AS total_days_supply,
    sum(qty_dispensed)::DECIMAL(18, 2) AS total_quantity,
    greatest(0, least(1, total_days_supply / 365))::DECIMAL(5, 4) AS pdc,
    total_days_supply >= 292 AS is_adherent, sum(tot_rx_cst_amt)::DECIMAL(18, 2) AS total_cost
FROM silver_upsert JOIN dim_beneficiary ON beneficiary_id = desynpuf_id
WHERE srvc_dt IS NOT NULL AND ndc IS NOT NULL GROUP BY 1, 2, 3, 4
