WITH flags AS (
    FROM (SELECT desynpuf_id, year, bene_death_dt, coalesce(COLUMNS('^sp_(?:[^s]|str)'), false)
        FROM silver_beneficiary)
    UNPIVOT (is_case FOR condition_flag IN (COLUMNS('^sp_')))
), followed AS (
    SELECT *, (
        SELECT max(old.year) = own.year - 1 AND NOT bool_or(old.is_case) FROM flags old
        WHERE old.desynpuf_id = own.desynpuf_id AND old.condition_flag = own.condition_flag
            AND old.year < own.year
    ) AS at_risk
    FROM flags own
)
SELECT year, condition_flag, count(*) FILTER (WHERE is_case) AS case_count,
    count(*) FILTER (WHERE is_case AND year(bene_death_dt) = year) AS death_count,
    count(*) FILTER (WHERE at_risk) AS at_risk_count,
    count(*) FILTER (WHERE at_risk AND is_case) AS new_case_count,
    ((20000 * new_case_count + at_risk_count) // nullif(2 * at_risk_count, 0) * 0.01)::DECIMAL(5, 2)
        AS incidence_pct,
    ((20000 * death_count + case_count) // nullif(2 * case_count, 0) * 0.01)::DECIMAL(5, 2)
        AS death_pct
FROM followed GROUP BY 1, 2
