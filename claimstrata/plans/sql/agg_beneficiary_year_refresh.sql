WITH claims AS (
    SELECT * EXCLUDE (pde_count, pde_total_cost) FROM agg_beneficiary_year
        WHERE total_claim_count > 0
), fills AS (
    SELECT beneficiary_id, year, sum(pde_count)::BIGINT AS pde_count,
        sum(total_cost)::DECIMAL(18, 2) AS pde_total_cost
    FROM agg_medication_adherence_refresh GROUP BY ALL
)
SELECT beneficiary_id, year, coalesce(COLUMNS(* EXCLUDE (beneficiary_id, year)), 0)
FROM (FROM claims FULL JOIN fills USING (beneficiary_id, year))
