-- Visit claims bound for silver or quarantine, typed, with the reason for a rejection.
WITH typed AS (
    SELECT r, clm_id, desynpuf_id, _row_hash,
        try_cast(regexp_extract(COLUMNS('^segment'), '^ *([+-]?\d+) *$', 1) AS SMALLINT),
        try_strptime(regexp_extract(COLUMNS('_dt$'), '^ *(\d{8}) *$', 1), '%Y%m%d')::DATE,
        CASE WHEN regexp_full_match(COLUMNS('_amt?$'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             THEN try_cast(trim(COLUMNS('_amt?$')) AS DECIMAL(12, 2)) ELSE 0 END,
        nullif(trim(COLUMNS('_num$|_npi$|_cd'), ' '), '')
    FROM outpatient_claims r JOIN hash_of_row ON whole_row = to_json(r)
), keyed AS (
    SELECT *, clm_id IS NULL OR desynpuf_id IS NULL OR segment IS NULL AS keyless FROM typed
    QUALIFY keyless OR row_number() OVER (PARTITION BY keyless, clm_id, segment ORDER BY r) = 1
)
SELECT clm_id, desynpuf_id, segment, COLUMNS('_dt$'), COLUMNS('_num$|_npi$'), COLUMNS('_amt?$'),
        [*COLUMNS('^icd9_dgns_cd_\d')] AS icd9_dgns_cd,
        [*COLUMNS('^icd9_prcdr_cd_\d')] AS icd9_prcdr_cd,
        [*COLUMNS('^hcpcs_cd_\d')] AS hcpcs_cd,
        _row_hash,
        CASE WHEN keyless THEN 'null key'
             WHEN list_count([*COLUMNS('_amt?$')]) < 5 THEN 'amount out of range'
             WHEN clm_thru_dt < clm_from_dt THEN 'clm_thru_dt < clm_from_dt'
        END AS _rejection_reason
FROM keyed
