SELECT beneficiary_id, ndc, drug_name, year(service_date)::SMALLINT AS year, count(*) AS pde_count,
    coalesce(sum(days_supply), 0)::BIGINT AS total_days_supply,
    sum(quantity_dispensed)::DECIMAL(18, 2) AS total_quantity,
    greatest(0, least(1, total_days_supply / 365))::DECIMAL(5, 4) AS pdc,
    total_days_supply >= 292 AS is_adherent, sum(total_cost_amount)::DECIMAL(18, 2) AS total_cost
FROM fct_prescription_events WHERE service_date IS NOT NULL GROUP BY 1, 2, 3, 4
