SELECT row_number() OVER (ORDER BY icd9_code) AS diagnosis_key, icd9_code,
    NULL::VARCHAR AS description, NULL::VARCHAR AS category
FROM (SELECT DISTINCT unnest(icd9_dgns_cd[1:2]) AS icd9_code FROM silver_claims)
WHERE icd9_code IS NOT NULL
