-- Physician claims bound for silver or quarantine, typed, with the reason for a rejection.
WITH candidates AS (
    SELECT r.*, _row_hash, clm_id IS NULL OR desynpuf_id IS NULL AS keyless
    FROM carrier_claims r JOIN hash_of_row ON whole_row = to_json(r)
    QUALIFY keyless OR row_number() OVER (PARTITION BY keyless, clm_id ORDER BY r) = 1
), typed AS (
    SELECT clm_id, desynpuf_id, _row_hash, keyless,
        try_strptime(regexp_extract(COLUMNS('_dt$'), '^ *(\d{8}) *$', 1), '%Y%m%d')::DATE,
        CASE WHEN regexp_full_match(COLUMNS('_amt_'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             THEN try_cast(trim(COLUMNS('_amt_')) AS DECIMAL(12, 2)) ELSE 0 END,
        nullif(trim(COLUMNS('_num_|_npi_|_cd_'), ' '), '')
    FROM candidates
)
SELECT clm_id, desynpuf_id, clm_from_dt, clm_thru_dt,
        [*COLUMNS('^icd9_dgns_cd_\d')] AS icd9_dgns_cd,
        [*COLUMNS('^prf_physn_npi_\d')] AS prf_physn_npi,
        [*COLUMNS('^tax_num_\d')] AS tax_num,
        [*COLUMNS('^hcpcs_cd_\d')] AS hcpcs_cd,
        [*COLUMNS('^line_nch_pmt_amt_\d')] AS line_nch_pmt_amt,
        [*COLUMNS('^line_bene_ptb_ddctbl_amt_\d')] AS line_bene_ptb_ddctbl_amt,
        [*COLUMNS('^line_bene_prmry_pyr_pd_amt_\d')] AS line_bene_prmry_pyr_pd_amt,
        [*COLUMNS('^line_coinsrnc_amt_\d')] AS line_coinsrnc_amt,
        [*COLUMNS('^line_alowd_chrg_amt_\d')] AS line_alowd_chrg_amt,
        [*COLUMNS('^line_prcsg_ind_cd_\d')] AS line_prcsg_ind_cd,
        [*COLUMNS('^line_icd9_dgns_cd_\d')] AS line_icd9_dgns_cd,
        _row_hash,
        CASE WHEN keyless THEN 'null key'
             WHEN list_count([*COLUMNS('_amt_')]) < 65 THEN 'amount out of range'
             WHEN clm_thru_dt < clm_from_dt THEN 'clm_thru_dt < clm_from_dt'
        END AS _rejection_reason
FROM typed
