WITH rates AS (FROM readmission_rates WHERE stay_year BETWEEN 2008 AND 2010)
SELECT now.dx_code, now.stay_year, now.readmission_rate_pct,
    (now.readmission_rate_pct - earlier.readmission_rate_pct)::DECIMAL(5, 2) AS change_pp,
    now.readmission_rate_pct = (SELECT max(readmission_rate_pct) FROM rates) AS is_highest,
    now.readmission_rate_pct = (SELECT min(readmission_rate_pct) FROM rates) AS is_lowest,
    count(*) FILTER (WHERE change_pp < 0) OVER (PARTITION BY now.dx_code) = 2 AS always_improves
FROM rates now
LEFT JOIN rates earlier ON earlier.dx_code = now.dx_code AND earlier.stay_year = now.stay_year - 1
