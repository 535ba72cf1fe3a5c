WITH enlarged AS (
    FROM silver_claims UNION ALL BY NAME
    SELECT 'inpatient' AS claim_type, *, prvdr_num AS biller, clm_pmt_amt AS paid
    FROM late_inpatient_claims
), attributed AS (
    FROM enlarged WHERE biller IS NOT NULL
    QUALIFY claim_type = min(claim_type) OVER (PARTITION BY biller)
)
SELECT biller AS provider_id, claim_type AS provider_type, year(clm_from_dt)::SMALLINT AS year,
    count(*) AS claim_count,
    sum(coalesce(line_alowd_chrg_amt[1], paid))::DECIMAL(18, 2) AS total_charge_amount,
    total_charge_amount AS total_allowed_amount, sum(paid)::DECIMAL(18, 2) AS total_paid_amount,
    count(DISTINCT desynpuf_id) AS unique_beneficiary_count
FROM attributed SEMI JOIN silver_beneficiary USING (desynpuf_id)
WHERE clm_from_dt IS NOT NULL GROUP BY 1, 2, 3
