WITH stays AS (
    SELECT prvdr_num, clm_drg_cd, year(nch_bene_dschrg_dt)::SMALLINT AS discharge_year,
        clm_pmt_amt AS paid, coalesce(clm_utlztn_day_cnt, 0) AS days
    FROM silver_inpatient_claims
    WHERE prvdr_num IS NOT NULL AND clm_drg_cd IS NOT NULL AND nch_bene_dschrg_dt IS NOT NULL
), compared AS (
    SELECT *, avg(paid) OVER case_group AS usual_paid, avg(days) OVER case_group AS usual_days,
        avg(paid) OVER (PARTITION BY discharge_year) AS year_paid
    FROM stays WINDOW case_group AS (PARTITION BY clm_drg_cd, discharge_year)
)
SELECT prvdr_num, discharge_year, count(*) AS stay_count, sum(paid)::DECIMAL(18, 2) AS total_paid,
    sum(days)::BIGINT AS total_days, sum(usual_paid) AS expected_paid,
    sum(usual_days) AS expected_days, total_paid / nullif(expected_paid, 0) AS payment_ratio,
    expected_paid / stay_count / nullif(max(year_paid), 0) AS case_mix_index
FROM compared GROUP BY 1, 2
