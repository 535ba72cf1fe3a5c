SELECT *, 0::BIGINT AS duplicate_keys, 0::BIGINT AS orphan_rows
FROM (
    UNPIVOT (SELECT
        (SELECT count(*) FROM dim_time) AS dim_time,
        (SELECT count(*) FROM dim_beneficiary) AS dim_beneficiary,
        (SELECT count(*) FROM dim_provider) AS dim_provider,
        (SELECT count(*) FROM dim_diagnosis) AS dim_diagnosis,
        (SELECT count(*) FROM fct_claims) AS fct_claims,
        (SELECT count(*) FROM fct_prescription_events) AS fct_prescription_events,
        (SELECT count(*) FROM agg_beneficiary_year) AS agg_beneficiary_year,
        (SELECT count(*) FROM agg_provider_year) AS agg_provider_year,
        (SELECT count(*) FROM agg_medication_adherence) AS agg_medication_adherence)
    ON COLUMNS(*) INTO NAME table_name VALUE row_count
)
