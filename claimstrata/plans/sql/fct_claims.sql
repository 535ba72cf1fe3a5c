SELECT row_number() OVER (ORDER BY claim_type, clm_id, segment) AS claim_key,
    beneficiary_key, provider_key, time_key AS service_date_key, beneficiary_id, provider_id,
    clm_id AS claim_id, segment, claim_type,
    clm_from_dt AS service_date, clm_from_dt AS claim_from_date, clm_thru_dt AS claim_thru_date,
    icd9_dgns_cd[1] AS primary_diagnosis_code, icd9_dgns_cd[2] AS secondary_diagnosis_code,
    coalesce(icd9_prcdr_cd, hcpcs_cd)[1] AS procedure_code_1, icd9_prcdr_cd[2] AS procedure_code_2,
    clm_utlztn_day_cnt AS days_of_stay, NULL::DECIMAL(8, 2) AS quantity_dispensed,
    coalesce(line_alowd_chrg_amt[1], paid) AS total_charge_amount,
    total_charge_amount AS total_allowed_amount, paid AS total_payment_amount,
    (line_bene_ptb_ddctbl_amt[1] + line_coinsrnc_amt[1])::DECIMAL(18, 2)
        AS beneficiary_responsibility
FROM silver_claims
JOIN dim_beneficiary ON beneficiary_id = desynpuf_id
LEFT JOIN dim_provider ON provider_id = biller AND provider_type = claim_type
LEFT JOIN dim_time ON full_date = clm_from_dt
