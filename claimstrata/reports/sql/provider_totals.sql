-- Each provider's dated claims over all years; a patient counts once per year.
SELECT provider_id, claim_type AS provider_type,
    count(DISTINCT (beneficiary_id, year(service_date))) AS unique_patients,
    count(*) AS total_claims,
    sum(total_payment_amount)::DECIMAL(18, 2) AS total_reimbursement
FROM fct_claims WHERE provider_id IS NOT NULL AND service_date IS NOT NULL GROUP BY ALL
