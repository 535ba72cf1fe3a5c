WITH followed AS (
    SELECT prvdr_num, year(nch_bene_dschrg_dt)::SMALLINT AS discharge_year,
        lead(is_readmission) OVER in_order AS came_back,
        lead(prvdr_num) OVER in_order AS next_provider
    FROM readmission_stays JOIN (SELECT clm_id, segment, prvdr_num FROM silver_inpatient_claims)
        USING (clm_id, segment)
    WINDOW in_order AS (PARTITION BY desynpuf_id ORDER BY clm_admsn_dt, clm_id, segment)
)
SELECT prvdr_num, discharge_year, count(*) AS discharges,
    count(*) FILTER (WHERE came_back) AS readmitted,
    count(*) FILTER (WHERE came_back AND next_provider <> prvdr_num) AS readmitted_elsewhere,
    (round(10000 * readmitted / discharges) / 100)::DECIMAL(5, 2) AS readmission_rate_pct
FROM followed WHERE prvdr_num IS NOT NULL GROUP BY 1, 2
