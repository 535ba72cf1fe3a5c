SELECT claim_type, count(*) AS claim_count FROM fct_claims GROUP BY ALL
