SELECT len(list_filter([*COLUMNS('^has_')], lambda has: has))::INTEGER AS condition_count,
    count(DISTINCT beneficiary_id) AS beneficiary_count,
    coalesce(sum(total_claim_count), 0)::BIGINT AS claim_count,
    coalesce(sum(inpatient_days_of_stay), 0)::BIGINT AS inpatient_days,
    coalesce(sum(total_paid), 0)::DECIMAL(18, 2) AS claims_paid,
    coalesce(sum(pde_total_cost), 0)::DECIMAL(18, 2) AS drug_cost,
    (round(claims_paid * 100 / beneficiary_count) / 100)::DECIMAL(18, 2) AS paid_per_beneficiary
FROM dim_beneficiary LEFT JOIN agg_beneficiary_year USING (beneficiary_id) GROUP BY 1
