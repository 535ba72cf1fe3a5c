SELECT medical_condition, admission_type, insurance_provider, count(*) AS encounter_count,
    count(discharge_dt - admission_dt) AS dated_count,
    (round(sum(discharge_dt - admission_dt) * 100 / dated_count) / 100)::DECIMAL(18, 2)
        AS avg_stay_days,
    sum(billing_amt)::DECIMAL(18, 2) AS total_billed,
    (round(total_billed * 100 / encounter_count) / 100)::DECIMAL(18, 2) AS avg_billed
FROM silver_encounters GROUP BY 1, 2, 3
