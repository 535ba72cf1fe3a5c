WITH facts AS (
    SELECT beneficiary_id, year(service_date)::SMALLINT AS year,
        (claim_type IS NOT DISTINCT FROM 'inpatient')::INT AS stay,
        (claim_type IS NOT DISTINCT FROM 'outpatient')::INT AS visit,
        (claim_type IS NOT DISTINCT FROM 'carrier')::INT AS physician,
        coalesce(total_charge_amount, 0) AS cost, coalesce(total_payment_amount, 0) AS paid,
        coalesce(days_of_stay, 0) AS days, claim_key, pde_key, total_cost_amount
    FROM (FROM fct_claims UNION ALL BY NAME FROM fct_prescription_events)
)
SELECT beneficiary_id, year,
    sum(stay)::BIGINT AS inpatient_claim_count,
    sum(stay * cost)::DECIMAL(18, 2) AS inpatient_total_cost,
    sum(stay * paid)::DECIMAL(18, 2) AS inpatient_total_paid,
    sum(days)::BIGINT AS inpatient_days_of_stay,
    sum(visit)::BIGINT AS outpatient_claim_count,
    sum(visit * cost)::DECIMAL(18, 2) AS outpatient_total_cost,
    sum(visit * paid)::DECIMAL(18, 2) AS outpatient_total_paid,
    sum(physician)::BIGINT AS carrier_claim_count,
    sum(physician * cost)::DECIMAL(18, 2) AS carrier_total_cost,
    sum(physician * paid)::DECIMAL(18, 2) AS carrier_total_paid,
    count(claim_key) AS total_claim_count,
    sum(cost)::DECIMAL(18, 2) AS total_cost,
    sum(paid)::DECIMAL(18, 2) AS total_paid,
    count(pde_key) AS pde_count,
    coalesce(sum(total_cost_amount), 0)::DECIMAL(18, 2) AS pde_total_cost
FROM facts WHERE year IS NOT NULL GROUP BY ALL
