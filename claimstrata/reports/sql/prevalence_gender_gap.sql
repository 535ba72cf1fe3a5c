WITH rates AS (UNPIVOT (FROM prevalence_by_gender) ON COLUMNS('^pct_'))
SELECT condition_name, max(value) FILTER (WHERE gender = 'Female') AS female_pct,
    max(value) FILTER (WHERE gender = 'Male') AS male_pct,
    abs(female_pct - male_pct)::DECIMAL(4, 1) AS gap_pp,
    (gap_pp = max(gap_pp) OVER ()) IS TRUE AS is_largest_gap, (gap_pp = 0) IS TRUE AS is_parity
FROM unnest(['diabetes', 'heart_failure', 'copd', 'ami', 'stroke', 'cancer', 'depression', 'ckd'])
    conditions(condition_name)
LEFT JOIN rates ON name = 'pct_' || condition_name GROUP BY 1
