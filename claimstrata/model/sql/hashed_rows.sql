-- Every staged row as JSON, with the record text and hash of the columns that its hash covers.
WITH covered (table_name, whole_row, fields) AS (
    SELECT 'beneficiary_' || year, to_json(r),
        [desynpuf_id, year::VARCHAR,
            *COLUMNS(lambda c: c NOT SIMILAR TO 'desynpuf_id|year|.*_mons|plan_.*')]
    FROM staged_beneficiary r
    UNION ALL
    SELECT 'inpatient_claims', to_json(r),
        [clm_id, desynpuf_id, segment, clm_from_dt, clm_thru_dt, clm_admsn_dt, prvdr_num,
         clm_pmt_amt, clm_utlztn_day_cnt, clm_drg_cd, admtng_icd9_dgns_cd, icd9_dgns_cd_1]
    FROM inpatient_claims r
    UNION ALL
    SELECT 'inpatient_resent', to_json(r),
        [clm_id, desynpuf_id, segment, clm_from_dt, clm_thru_dt, clm_admsn_dt, prvdr_num,
         clm_pmt_amt, clm_utlztn_day_cnt, clm_drg_cd, admtng_icd9_dgns_cd, icd9_dgns_cd_1]
    FROM inpatient_resent r
    UNION ALL
    SELECT 'outpatient_claims', to_json(r),
        [clm_id, desynpuf_id, segment, clm_from_dt, clm_thru_dt, prvdr_num, clm_pmt_amt,
         icd9_dgns_cd_1]
    FROM outpatient_claims r
    UNION ALL
    SELECT 'carrier_claims', to_json(r),
        [clm_id, desynpuf_id, clm_from_dt, clm_thru_dt, icd9_dgns_cd_1, hcpcs_cd_1,
         line_nch_pmt_amt_1, line_nch_pmt_amt_2]
    FROM carrier_claims r
    UNION ALL
    SELECT 'prescription_drug_events', to_json(r), [pde_id, *COLUMNS(* EXCLUDE (pde_id))]
    FROM prescription_drug_events r
    UNION ALL
    SELECT 'prescription_resent', to_json(r), [pde_id, *COLUMNS(* EXCLUDE (pde_id))]
    FROM prescription_resent r
    UNION ALL
    SELECT 'hospital_encounters', to_json(r),
        [name, age, gender, date_of_admission, discharge_date, medical_condition, hospital,
         billing_amount]
    FROM hospital_encounters r
)
SELECT table_name, whole_row,
    '(' || array_to_string(list_transform(fields, lambda f:
        CASE WHEN f IS NULL THEN ''
             WHEN regexp_full_match(f, '[^ \t\n\v\f\r"\\,()]+') THEN f
             ELSE '"' || regexp_replace(f, '(["\\])', '\1\1', 'g') || '"' END), ',') || ')'
                 AS row_text,
    md5(row_text) AS row_hash
FROM covered
