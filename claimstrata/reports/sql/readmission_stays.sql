SELECT clm_id, segment, desynpuf_id, clm_admsn_dt, nch_bene_dschrg_dt,
    admtng_icd9_dgns_cd AS dx_code,
    year(clm_admsn_dt)::SMALLINT AS stay_year,
    lag(nch_bene_dschrg_dt) OVER in_order AS prior_discharge_dt,
    (clm_admsn_dt - prior_discharge_dt)::INTEGER AS gap_days,
    (gap_days <= 30) IS TRUE AS is_readmission
FROM silver_inpatient_claims
WHERE COLUMNS('clm_admsn_dt|nch_bene_dschrg_dt|admtng_icd9_dgns_cd') IS NOT NULL
WINDOW in_order AS (PARTITION BY desynpuf_id ORDER BY clm_admsn_dt, clm_id, segment)
