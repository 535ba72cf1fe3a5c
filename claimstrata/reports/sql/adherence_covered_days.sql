-- Walks through the fills one by one and lists every covered day.
WITH RECURSIVE fills AS (
    SELECT beneficiary_id, ndc, service_date, days_supply,
        row_number() OVER (PARTITION BY beneficiary_id, ndc ORDER BY service_date, pde_id)
            AS fill_no
    FROM fct_prescription_events WHERE service_date IS NOT NULL AND days_supply > 0
), spans AS (
    SELECT beneficiary_id, ndc, fill_no, service_date AS first_day, days_supply
    FROM fills WHERE fill_no = 1
    UNION ALL
    SELECT f.beneficiary_id, f.ndc, f.fill_no,
        greatest(f.service_date, s.first_day + s.days_supply),
        f.days_supply
    FROM spans s
    JOIN fills f ON f.beneficiary_id = s.beneficiary_id AND f.ndc = s.ndc
        AND f.fill_no = s.fill_no + 1
), days AS (
    SELECT beneficiary_id, ndc,
        year(first_day + unnest(range(days_supply))::INTEGER)::SMALLINT AS year
    FROM spans
)
SELECT beneficiary_id, ndc, year, count(*)::INTEGER AS covered_days,
    (covered_days / if(year = 2008, 366, 365))::DECIMAL(5, 4) AS pdc,
    covered_days >= if(year = 2008, 293, 292) AS is_adherent
FROM days WHERE year BETWEEN 2008 AND 2010 GROUP BY 1, 2, 3
