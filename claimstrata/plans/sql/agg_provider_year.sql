SELECT provider_id, year(service_date)::SMALLINT AS year, count(*) AS claim_count,
    sum(COLUMNS('total_(charge|allowed)_amount'))::DECIMAL(18, 2),
    sum(total_payment_amount)::DECIMAL(18, 2) AS total_paid_amount,
    count(DISTINCT beneficiary_id) AS unique_beneficiary_count
FROM fct_claims WHERE provider_id IS NOT NULL AND service_date IS NOT NULL GROUP BY ALL
