SELECT chart, series, label, value::DECIMAL(18, 2) AS point_value
FROM (
    SELECT 'headline' AS chart, 'count' AS series, 'beneficiaries' AS label, count(*) AS value
    FROM dim_beneficiary
    UNION ALL SELECT 'headline', 'count', 'claims', count(*) FROM fct_claims
    UNION ALL SELECT 'headline', 'count', 'prescription_events', count(*)
        FROM fct_prescription_events
    UNION ALL SELECT 'gender', gender, name[5:], value
              FROM (UNPIVOT (FROM prevalence_by_gender) ON COLUMNS('^pct_'))
    UNION ALL SELECT 'age', name[5:], age_group, value
              FROM (UNPIVOT (FROM prevalence_by_age_group) ON COLUMNS('^pct_'))
              WHERE age_group <> 'Unknown'
    UNION ALL SELECT 'providers', provider_type, provider_id, total_reimbursement
              FROM top_providers_by_reimbursement
    UNION ALL SELECT 'readmission', dx_code, stay_year::VARCHAR, readmission_rate_pct
              FROM readmission_rates WHERE stay_year BETWEEN 2008 AND 2010
)
