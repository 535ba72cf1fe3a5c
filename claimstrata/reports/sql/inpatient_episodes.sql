-- An episode starts on an admission day that no earlier stay reaches.
WITH stays AS (
    SELECT desynpuf_id, clm_admsn_dt AS came, nch_bene_dschrg_dt AS went, clm_pmt_amt
    FROM silver_inpatient_claims WHERE came <= went
), starts AS (
    SELECT DISTINCT desynpuf_id, came AS start_dt FROM stays s
    WHERE NOT EXISTS (
        FROM stays e WHERE e.desynpuf_id = s.desynpuf_id AND e.came < s.came AND e.went >= s.came)
), episodes AS (
    SELECT s.desynpuf_id, start_dt, max(went) AS end_dt, count(*) AS claim_rows,
        sum(clm_pmt_amt)::DECIMAL(18, 2) AS total_paid
    FROM stays s ASOF JOIN starts ON s.desynpuf_id = starts.desynpuf_id AND came >= start_dt
    GROUP BY ALL
)
SELECT desynpuf_id, (row_number() OVER in_order)::INTEGER AS episode_no, * EXCLUDE (desynpuf_id),
    (start_dt - lag(end_dt) OVER in_order)::INTEGER AS gap_days,
    (gap_days <= 30) IS TRUE AS is_readmission
FROM episodes WINDOW in_order AS (PARTITION BY desynpuf_id ORDER BY start_dt)
