WITH services AS (
    SELECT 'silver' AS layer, claim_type AS service_type, clm_id AS record_id, segment,
        desynpuf_id AS beneficiary_id, clm_from_dt AS service_date, icd9_dgns_cd[1] AS code,
        paid AS amount
    FROM silver_claims UNION ALL
    SELECT 'silver', 'prescription', pde_id, 1::SMALLINT, desynpuf_id, srvc_dt, ndc, tot_rx_cst_amt
    FROM silver_prescriptions UNION ALL
    SELECT 'gold', claim_type, claim_id, segment, beneficiary_id, service_date,
        primary_diagnosis_code, total_payment_amount
    FROM fct_claims UNION ALL
    SELECT 'gold', 'prescription', pde_id, 1::SMALLINT, beneficiary_id, service_date, ndc,
        total_cost_amount
    FROM fct_prescription_events
)
SELECT 'period' AS lookup, * FROM services WHERE year(service_date) = 2009 UNION ALL
SELECT 'patient', * FROM services WHERE beneficiary_id IN (
    SELECT desynpuf_id FROM silver_inpatient_claims GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10
)
