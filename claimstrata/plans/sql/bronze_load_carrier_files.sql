SELECT path AS source_path, sample_no, file_half, fields[1] AS desynpuf_id, fields[2] AS clm_id,
    fields[3] AS clm_from_dt, fields[4] AS clm_thru_dt, fields[5:12] AS icd9_dgns_cd,
    fields[13:25] AS prf_physn_npi, fields[26:38] AS tax_num, fields[39:51] AS hcpcs_cd,
    fields[52:64] AS line_nch_pmt_amt, fields[65:77] AS line_bene_ptb_ddctbl_amt,
    fields[78:90] AS line_bene_prmry_pyr_pd_amt, fields[91:103] AS line_coinsrnc_amt,
    fields[104:116] AS line_alowd_chrg_amt, fields[117:129] AS line_prcsg_ind_cd,
    fields[130:142] AS line_icd9_dgns_cd
FROM loaded_records WHERE table_name = 'carrier_claims'
