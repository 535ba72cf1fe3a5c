SELECT (row_number() OVER (ORDER BY count(*) DESC, provider_id))::INTEGER AS rank_no, provider_id,
    count(*) AS claim_count
FROM fct_claims WHERE provider_id IS NOT NULL GROUP BY provider_id QUALIFY rank_no <= 10
