SELECT *, row_number() OVER (ORDER BY delivery_no, claim_type, claim_id, segment) AS claim_key
FROM (
    SELECT claim_type, claim_id, segment, 1 AS delivery_no FROM fct_claims
    UNION ALL
    SELECT 'inpatient', clm_id, segment, 2
    FROM late_inpatient_claims SEMI JOIN silver_beneficiary USING (desynpuf_id)
)
