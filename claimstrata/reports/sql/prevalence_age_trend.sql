WITH rates AS (UNPIVOT (FROM prevalence_by_age_group WHERE age_group <> 'Unknown')
    ON COLUMNS('^pct_'))
SELECT condition_name, max(value) FILTER (WHERE age_group = 'Under 65') AS youngest_pct,
    max(value) FILTER (WHERE age_group = '85+') AS oldest_pct,
    (oldest_pct - youngest_pct)::DECIMAL(4, 1) AS rise_pp, max(value) AS peak_pct,
    first(age_group ORDER BY value DESC, sort_order) AS peak_group,
    first(age_group ORDER BY value, sort_order) AS low_group,
    (rise_pp = max(rise_pp) OVER ()) IS TRUE AS is_fastest_rising,
    (peak_pct = max(peak_pct) OVER ()) IS TRUE AS is_highest_overall
FROM unnest(['diabetes', 'heart_failure', 'copd', 'ami', 'stroke', 'depression', 'ckd'])
    conditions(condition_name)
LEFT JOIN rates ON name = 'pct_' || condition_name GROUP BY 1
