SELECT icd9_code, count(DISTINCT (claim_type, clm_id, segment)) AS claim_count,
    count(*) FILTER (WHERE position = 1) AS primary_count,
    count(DISTINCT desynpuf_id) AS beneficiary_count
FROM (SELECT *, unnest(icd9_dgns_cd) AS icd9_code, generate_subscripts(icd9_dgns_cd, 1) AS position
      FROM silver_claims)
WHERE icd9_code IS NOT NULL GROUP BY ALL
