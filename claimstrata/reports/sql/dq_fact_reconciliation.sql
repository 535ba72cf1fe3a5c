WITH traced AS (
    SELECT s.claim_type AS source_name, desynpuf_id, paid, false AS no_ndc, claim_key AS fact_key,
        provider_id IS NULL AS no_provider, service_date_key, total_payment_amount AS fact_paid
    FROM silver_claims s
    LEFT JOIN fct_claims f
        ON (f.claim_type, claim_id, f.segment) = (s.claim_type, clm_id, s.segment)
    UNION ALL
    SELECT 'prescription', desynpuf_id, tot_rx_cst_amt, s.ndc IS NULL, pde_key, false,
        service_date_key, total_cost_amount
    FROM silver_prescriptions s LEFT JOIN fct_prescription_events USING (pde_id)
)
SELECT source_name, count(desynpuf_id) AS silver_rows,
    count(desynpuf_id) - count(beneficiary_id) AS unknown_beneficiary,
    count(beneficiary_id) FILTER (WHERE no_ndc) AS missing_ndc, count(fact_key) AS fact_rows,
    count(fact_key) FILTER (WHERE no_provider) AS without_provider,
    count(fact_key) - count(service_date_key) AS without_date_key,
    coalesce(sum(paid), 0)::DECIMAL(18, 2) AS silver_amount,
    coalesce(sum(fact_paid), 0)::DECIMAL(18, 2) AS fact_amount
FROM unnest(['inpatient', 'outpatient', 'carrier', 'prescription']) sources(source_name)
LEFT JOIN traced USING (source_name)
LEFT JOIN dim_beneficiary ON beneficiary_id = desynpuf_id
GROUP BY ALL
