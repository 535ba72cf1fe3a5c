SELECT clm_id AS claim_id, desynpuf_id AS beneficiary_id, clm_from_dt AS service_date,
    list_sum(line_alowd_chrg_amt)::DECIMAL(18, 2) AS total_allowed_amount,
    list_sum(line_nch_pmt_amt)::DECIMAL(18, 2) AS total_payment_amount,
    list_sum(line_bene_prmry_pyr_pd_amt)::DECIMAL(18, 2) AS other_payer_amount,
    list_sum(line_bene_ptb_ddctbl_amt || line_coinsrnc_amt)::DECIMAL(18, 2)
        AS beneficiary_responsibility,
    (total_payment_amount - line_nch_pmt_amt[1])::DECIMAL(18, 2) AS payment_beyond_first_line
FROM silver_carrier_claims SEMI JOIN silver_beneficiary USING (desynpuf_id)
