WITH checks (table_name, check_name, staged, silver) AS (
    SELECT 'beneficiary', 'bene_death_dt < bene_birth_dt',
        ['bene_death_dt', 'bene_birth_dt'], list(bene_death_dt < bene_birth_dt)
    FROM silver_beneficiary
    UNION ALL
    SELECT claim_type || '_claims', 'clm_thru_dt < clm_from_dt',
        ['clm_thru_dt', 'clm_from_dt'], list(clm_thru_dt < clm_from_dt)
    FROM unnest(['inpatient', 'outpatient', 'carrier']) types(claim_type)
    LEFT JOIN silver_claims USING (claim_type) GROUP BY claim_type
    UNION ALL
    SELECT 'inpatient_claims', 'nch_bene_dschrg_dt < clm_admsn_dt',
        ['nch_bene_dschrg_dt', 'clm_admsn_dt'], list(nch_bene_dschrg_dt < clm_admsn_dt)
    FROM silver_inpatient_claims
    UNION ALL
    SELECT 'hospital_encounters', 'discharge_date < date_of_admission',
        ['discharge_date', 'date_of_admission'], list(discharge_dt < admission_dt)
    FROM silver_encounters
), raw_dates AS (
    SELECT c.table_name, check_name, list_transform(staged, lambda name: if(name LIKE '%dt',
        try_strptime(regexp_extract(whole_row ->> name, '^ *(\d{8}) *$', 1), '%Y%m%d')::DATE,
        try_cast(regexp_extract(whole_row ->> name, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE))) AS days
    FROM checks c LEFT JOIN hashed_rows r
        ON regexp_replace(r.table_name, '_\d+$', '') = c.table_name
), before_cleaning AS (
    SELECT table_name, check_name, count(days[1] < days[2]) AS staged_checked,
        count(*) FILTER (WHERE days[1] < days[2]) AS staged_violations
    FROM raw_dates GROUP BY ALL
)
SELECT b.*, coalesce(list_count(silver), 0) AS silver_checked,
    coalesce(len(list_filter(silver, lambda breached: breached)), 0) AS silver_violations
FROM before_cleaning b JOIN checks USING (table_name, check_name)
