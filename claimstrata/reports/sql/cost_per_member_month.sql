SELECT b.year, sp_state_code, count(*) AS beneficiary_count,
    sum(if(bene_hi_cvrage_tot_mons BETWEEN 0 AND 12, bene_hi_cvrage_tot_mons, 0))::BIGINT
        AS member_months,
    coalesce(sum(total_paid), 0)::DECIMAL(18, 2) AS claims_paid,
    coalesce(sum(pde_total_cost), 0)::DECIMAL(18, 2) AS drug_cost,
    (round((claims_paid + drug_cost) * 100 / nullif(member_months, 0)) / 100)::DECIMAL(18, 2)
        AS cost_per_month
FROM silver_beneficiary b
LEFT JOIN agg_beneficiary_year a ON beneficiary_id = desynpuf_id AND a.year = b.year
GROUP BY 1, 2
