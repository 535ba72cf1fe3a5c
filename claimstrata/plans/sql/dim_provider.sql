SELECT row_number() OVER (ORDER BY biller) AS provider_key, biller AS provider_id,
    min(claim_type) AS provider_type, NULL::VARCHAR AS state_code
FROM silver_claims WHERE biller IS NOT NULL GROUP BY biller
