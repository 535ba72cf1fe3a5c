SELECT ndc, year, count(*) AS patient_count, count(*) FILTER (WHERE is_adherent) AS adherent_count,
    (round(10000 * adherent_count / patient_count) / 100)::DECIMAL(5, 2) AS adherent_pct,
    (round(sum(pdc) * 10000 / patient_count) / 10000)::DECIMAL(5, 4) AS avg_pdc,
    sum(pde_count)::BIGINT AS fill_count, sum(total_cost)::DECIMAL(18, 2) AS total_cost
FROM agg_medication_adherence GROUP BY 1, 2
