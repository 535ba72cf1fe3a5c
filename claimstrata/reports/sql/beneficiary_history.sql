-- Years of one run keep a constant distance to their rank among the years with the same values.
WITH runs AS (
    SELECT desynpuf_id, year, bene_birth_dt, bene_sex, bene_race, sp_state_code, bene_county_cd,
        year - row_number() OVER (PARTITION BY desynpuf_id, bene_birth_dt, bene_sex, bene_race,
            sp_state_code, bene_county_cd ORDER BY year) AS run
    FROM silver_beneficiary
), versions AS (
    SELECT min(year) AS from_year, max(year) AS thru_year, * EXCLUDE (year) FROM runs GROUP BY ALL
)
SELECT desynpuf_id,
    (row_number() OVER (PARTITION BY desynpuf_id ORDER BY from_year))::INTEGER AS version_no,
    * EXCLUDE (desynpuf_id, run),
    thru_year = max(thru_year) OVER (PARTITION BY desynpuf_id) AS is_latest
FROM versions
