WITH verdicts (table_name, reason) AS (
    SELECT 'beneficiary', _rejection_reason FROM judged_beneficiary
    UNION ALL SELECT 'inpatient_claims', _rejection_reason FROM judged_inpatient
        WHERE delivery_no = 1
    UNION ALL SELECT 'outpatient_claims', _rejection_reason FROM judged_outpatient
    UNION ALL SELECT 'carrier_claims', _rejection_reason FROM judged_carrier
    UNION ALL SELECT 'prescription_drug_events', _rejection_reason
              FROM judged_prescriptions WHERE delivery_no = 1
    UNION ALL SELECT 'hospital_encounters', _rejection_reason FROM judged_encounters
), staged AS (
    SELECT regexp_replace(table_name, '_\d+$', '') AS feed, sum(row_count)::BIGINT AS staged_rows
    FROM bronze_row_counts GROUP BY ALL
)
SELECT feed AS table_name, staged_rows, staged_rows - count(v.table_name) AS dropped_copies,
    count(v.table_name) - count(reason) AS loaded_rows, count(reason) AS quarantined_rows,
    0::BIGINT AS added_on_rerun
FROM staged LEFT JOIN verdicts v ON feed = v.table_name
GROUP BY feed, staged_rows
