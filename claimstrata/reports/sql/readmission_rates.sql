SELECT dx_code, stay_year, count(*) AS total_stays,
    count(*) FILTER (WHERE is_readmission) AS readmissions,
    (round(10000 * readmissions / total_stays) / 100)::DECIMAL(5, 2) AS readmission_rate_pct
FROM readmission_stays
WHERE dx_code IN (
    SELECT admtng_icd9_dgns_cd AS code FROM silver_inpatient_claims WHERE code IS NOT NULL
    GROUP BY code ORDER BY count(*) DESC, code LIMIT 5)
GROUP BY 1, 2
