SELECT provider_id, provider_type, count(*) AS distinct_patients,
    sum(years)::BIGINT AS patient_years,
    count(*) FILTER (WHERE years >= 2) AS returning_patients
FROM (SELECT provider_id, beneficiary_id, count(DISTINCT year(service_date)) AS years
      FROM fct_claims WHERE service_date IS NOT NULL GROUP BY ALL)
JOIN dim_provider USING (provider_id) GROUP BY ALL
