WITH rejected AS (
    FROM quarantine_beneficiary UNION ALL BY NAME FROM quarantine_inpatient_claims
    UNION ALL BY NAME FROM quarantine_outpatient_claims
    UNION ALL BY NAME FROM quarantine_carrier_claims
    UNION ALL BY NAME FROM quarantine_prescriptions UNION ALL BY NAME FROM quarantine_encounters
), staged AS (
    SELECT 'staging.' || regexp_replace(table_name, '\d+$', '*') AS _source_table,
        sum(row_count)::BIGINT AS staged_rows
    FROM bronze_row_counts GROUP BY ALL
)
SELECT _source_table AS source_table, _rejection_reason AS rejection_reason,
    count(*) AS rejected_rows, staged_rows,
    (round(10000 * rejected_rows / staged_rows) / 100)::DECIMAL(5, 2) AS rejected_pct
FROM rejected JOIN staged USING (_source_table) GROUP BY 1, 2, 4
