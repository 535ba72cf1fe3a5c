WITH stated AS (
    SELECT desynpuf_id, year, unnest(['inpatient', 'outpatient', 'carrier']) AS claim_type,
        unnest([medreimb_ip, medreimb_op, medreimb_car])::DECIMAL(18, 2) AS summary_paid
    FROM silver_beneficiary
)
SELECT desynpuf_id, year, claim_type, count(clm_id) AS claim_count, summary_paid,
    sum(coalesce(clm_pmt_amt, list_sum(line_nch_pmt_amt), 0))::DECIMAL(18, 2) AS claims_paid,
    (summary_paid - claims_paid)::DECIMAL(18, 2) AS difference
FROM stated
LEFT JOIN (SELECT *, year(clm_from_dt)::SMALLINT AS year FROM silver_claims)
    USING (desynpuf_id, year, claim_type)
GROUP BY 1, 2, 3, 5 HAVING difference <> 0
