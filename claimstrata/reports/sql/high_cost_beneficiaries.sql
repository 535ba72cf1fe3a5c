SELECT year, beneficiary_id, row_number() OVER costliest_first AS rank_no, spend,
    (sum(spend) OVER costliest_first)::DECIMAL(18, 2) AS cumulative_spend,
    cumulative_spend / nullif(sum(spend) OVER (PARTITION BY year), 0) AS cumulative_share
FROM (SELECT *, (total_paid + pde_total_cost)::DECIMAL(18, 2) AS spend FROM agg_beneficiary_year)
WINDOW costliest_first AS (PARTITION BY year ORDER BY spend DESC, beneficiary_id)
QUALIFY rank_no <= ceil(count(*) OVER (PARTITION BY year) / 100)
