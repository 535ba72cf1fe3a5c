WITH latest AS (
    FROM silver_beneficiary QUALIFY year = max(year) OVER (PARTITION BY desynpuf_id)
), measured (table_name, column_name, max_length, lengths) AS (
    SELECT 'dim_beneficiary', 'beneficiary_id', 20, list(length(desynpuf_id)) FROM latest
    UNION ALL SELECT 'dim_beneficiary', 'state_code', 2, list(length(sp_state_code::TEXT))
        FROM latest
    UNION ALL SELECT 'dim_beneficiary', 'county_code', 3, list(length(bene_county_cd::TEXT))
        FROM latest
    UNION ALL SELECT 'dim_provider', 'provider_id', 50, list(length(provider_id)) FROM dim_provider
    UNION ALL SELECT 'dim_diagnosis', 'icd9_code', 10, list(length(icd9_code)) FROM dim_diagnosis
    UNION ALL SELECT 'fct_claims', name, 10, value
    FROM (UNPIVOT (SELECT coalesce(list(length(COLUMNS('_code'))), []) FROM fct_claims)
        ON COLUMNS(*))
)
SELECT table_name, column_name, max_length, coalesce(list_count(lengths), 0) AS checked_rows,
    coalesce(len(list_filter(lengths, lambda n: n > max_length)), 0) AS too_long_rows,
    list_max(lengths)::INTEGER AS longest
FROM measured
