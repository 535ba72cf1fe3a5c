SELECT ndc, course.year, is_adherent, count(*) AS patient_count,
    count(*) FILTER (WHERE inpatient_claim_count > 0) AS admitted_count,
    ((20000 * admitted_count + patient_count) // (2 * patient_count) * 0.01)::DECIMAL(5, 2)
        AS admitted_pct,
    coalesce(sum(inpatient_days_of_stay), 0)::BIGINT AS inpatient_days,
    coalesce(sum(total_paid), 0)::DECIMAL(18, 2) AS claims_paid,
    coalesce(sum(pde_total_cost), 0)::DECIMAL(18, 2) AS drug_cost,
    (((claims_paid + drug_cost) * 200 + sign(claims_paid + drug_cost) * patient_count)::BIGINT
        // (2 * patient_count) * 0.01)::DECIMAL(18, 2) AS cost_per_patient
FROM agg_medication_adherence course
JOIN silver_beneficiary insured
    ON desynpuf_id = course.beneficiary_id AND insured.year = course.year + 1
LEFT JOIN agg_beneficiary_year outcome
    ON outcome.beneficiary_id = desynpuf_id AND outcome.year = insured.year
WHERE course.year IN (2008, 2009) GROUP BY 1, 2, 3
