SELECT prf_physn_npi[1] AS provider_id, year(clm_from_dt)::SMALLINT AS year,
    count(*) AS claim_count,
    sum(line_alowd_chrg_amt[1])::DECIMAL(18, 2) AS total_allowed_amount,
    sum(line_nch_pmt_amt[1])::DECIMAL(18, 2) AS total_paid_amount,
    count(DISTINCT desynpuf_id) AS unique_beneficiary_count
FROM silver_carrier_claims SEMI JOIN silver_beneficiary USING (desynpuf_id)
WHERE provider_id IS NOT NULL AND clm_from_dt IS NOT NULL GROUP BY ALL
