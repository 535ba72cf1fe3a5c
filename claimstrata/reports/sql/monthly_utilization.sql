WITH facts AS (
    SELECT claim_type AS service_type, service_date AS full_date, beneficiary_id,
        total_payment_amount AS amount
    FROM fct_claims
    UNION ALL
    SELECT 'prescription', service_date, beneficiary_id, total_cost_amount
        FROM fct_prescription_events
)
SELECT year, month, quarter, service_type, count(amount) AS record_count,
    count(DISTINCT beneficiary_id) AS beneficiary_count,
    coalesce(sum(amount), 0)::DECIMAL(18, 2) AS spend,
    (sum(spend) OVER (PARTITION BY year, service_type ORDER BY month))::DECIMAL(18, 2)
        AS spend_year_to_date
FROM (SELECT *, unnest(['inpatient', 'outpatient', 'carrier', 'prescription']) AS service_type
      FROM dim_time)
LEFT JOIN facts USING (service_type, full_date) GROUP BY 1, 2, 3, 4
