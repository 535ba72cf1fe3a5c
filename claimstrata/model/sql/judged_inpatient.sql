-- Stay claims of the first and the resent delivery, each judged on its own.
WITH delivered AS (
    SELECT 1 AS delivery_no, r FROM inpatient_claims r UNION ALL SELECT 2, r FROM inpatient_resent r
), hashed AS (
    SELECT delivery_no, r, unnest(r), _row_hash FROM delivered JOIN hash_of_row
        ON whole_row = to_json(r)
), typed AS (
    SELECT delivery_no, r, clm_id, desynpuf_id, _row_hash,
        try_cast(regexp_extract(COLUMNS('^segment|_cnt$'), '^ *([+-]?\d+) *$', 1) AS SMALLINT),
        try_strptime(regexp_extract(COLUMNS('_dt$'), '^ *(\d{8}) *$', 1), '%Y%m%d')::DATE,
        CASE WHEN regexp_full_match(COLUMNS('_amt?$'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             THEN try_cast(trim(COLUMNS('_amt?$')) AS DECIMAL(12, 2)) ELSE 0 END,
        nullif(trim(COLUMNS('_num$|_npi$|_cd'), ' '), '')
    FROM hashed
), keyed AS (
    SELECT *, clm_id IS NULL OR desynpuf_id IS NULL OR segment IS NULL AS keyless FROM typed
    QUALIFY keyless
        OR row_number() OVER (PARTITION BY delivery_no, keyless, clm_id, segment ORDER BY r) = 1
)
SELECT delivery_no, clm_id, desynpuf_id, segment, COLUMNS('_dt$'), COLUMNS('_num$|_npi$'),
        COLUMNS('_amt?$'), clm_utlztn_day_cnt, clm_drg_cd, admtng_icd9_dgns_cd,
        [*COLUMNS('^icd9_dgns_cd_\d')] AS icd9_dgns_cd,
        [*COLUMNS('^icd9_prcdr_cd_\d')] AS icd9_prcdr_cd,
        [*COLUMNS('^hcpcs_cd_\d')] AS hcpcs_cd,
        _row_hash,
        CASE WHEN keyless THEN 'null key'
             WHEN list_count([*COLUMNS('_amt?$')]) < 6 THEN 'amount out of range'
             WHEN clm_thru_dt < clm_from_dt THEN 'clm_thru_dt < clm_from_dt'
        END AS _rejection_reason
FROM keyed
