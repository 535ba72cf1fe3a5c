SELECT dense_rank() OVER (ORDER BY desynpuf_id) AS beneficiary_key, desynpuf_id AS beneficiary_id,
    bene_birth_dt AS date_of_birth,
    date_sub('year', bene_birth_dt, DATE '2008-01-01')::SMALLINT AS age_2008,
    bene_sex AS gender, bene_race AS race,
    left(sp_state_code::VARCHAR, 2) AS state_code, left(bene_county_cd::VARCHAR, 3) AS county_code,
    bool_or(sp_diabetes IS TRUE) OVER patient AS has_diabetes,
    bool_or(sp_chf IS TRUE) OVER patient AS has_heart_failure,
    bool_or(sp_copd IS TRUE) OVER patient AS has_copd,
    bool_or(sp_ischmcht IS TRUE) OVER patient AS has_ami,
    bool_or(sp_strketia IS TRUE) OVER patient AS has_stroke,
    bool_or(sp_cncr IS TRUE) OVER patient AS has_cancer,
    NULL::BOOLEAN AS has_hypertension, NULL::BOOLEAN AS has_hyperlipidemia,
    bool_or(sp_depressn IS TRUE) OVER patient AS has_depression,
    bool_or(sp_chrnkidn IS TRUE) OVER patient AS has_ckd,
    (count(*) FILTER (WHERE true IN (sp_diabetes, sp_chf, sp_copd, sp_ischmcht, sp_strketia,
        sp_cncr,
        sp_depressn, sp_chrnkidn)) OVER patient)::SMALLINT AS chronic_condition_count
FROM silver_beneficiary
WINDOW patient AS (PARTITION BY desynpuf_id)
QUALIFY year = max(year) OVER patient
