SELECT provider_id, provider_type, year(clm_from_dt)::SMALLINT AS year, count(*) AS claim_count,
    sum(coalesce(line_alowd_chrg_amt[1], paid))::DECIMAL(18, 2) AS total_charge_amount,
    total_charge_amount AS total_allowed_amount, sum(paid)::DECIMAL(18, 2) AS total_paid_amount,
    count(DISTINCT desynpuf_id) AS unique_beneficiary_count,
    count(*) FILTER (WHERE claim_type <> provider_type) AS other_type_claim_count
FROM silver_claims SEMI JOIN silver_beneficiary USING (desynpuf_id)
JOIN dim_provider ON provider_id = biller
WHERE clm_from_dt IS NOT NULL GROUP BY 1, 2, 3
