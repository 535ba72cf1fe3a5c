SELECT * FROM (
    SELECT clm_id, unnest(range(1, 14))::INTEGER AS line_no, desynpuf_id, clm_from_dt,
        unnest(COLUMNS('^(prf|tax|hcpcs|line)_'))
    FROM silver_carrier_claims
)
WHERE concat(prf_physn_npi, tax_num, hcpcs_cd, line_prcsg_ind_cd, line_icd9_dgns_cd) <> ''
   OR [*COLUMNS('_amt$')] <> [0, 0, 0, 0, 0]
