WITH care AS (
    SELECT desynpuf_id, clm_from_dt AS day, true AS is_visit
    FROM silver_claims WHERE claim_type <> 'inpatient'
    UNION ALL SELECT desynpuf_id, srvc_dt, false FROM silver_prescriptions
)
SELECT clm_id, segment, s.desynpuf_id, nch_bene_dschrg_dt,
    count(*) FILTER (WHERE is_visit) AS visit_count,
    (min(day) FILTER (WHERE is_visit) - nch_bene_dschrg_dt)::INTEGER AS days_to_first_visit,
    count(*) FILTER (WHERE NOT is_visit) AS fill_count
FROM silver_inpatient_claims s
LEFT JOIN care ON care.desynpuf_id = s.desynpuf_id AND day - nch_bene_dschrg_dt BETWEEN 1 AND 30
WHERE nch_bene_dschrg_dt IS NOT NULL GROUP BY 1, 2, 3, 4
