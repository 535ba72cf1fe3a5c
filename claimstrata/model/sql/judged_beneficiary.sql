-- Summaries bound for silver or quarantine, typed, with the reason for a rejection.
WITH candidates AS (
    SELECT r.*, _row_hash FROM staged_beneficiary r JOIN hash_of_row ON whole_row = to_json(r)
    QUALIFY desynpuf_id IS NULL OR row_number() OVER (PARTITION BY desynpuf_id, year ORDER BY r) = 1
), typed AS (
    SELECT desynpuf_id, year,
        try_strptime(regexp_extract(COLUMNS('_dt$'), '^ *(\d{8}) *$', 1), '%Y%m%d')::DATE,
        ['Male', 'Female'][list_position(['1', '2'], bene_sex_ident_cd)] AS bene_sex,
        ['White', 'Black', 'Other', 'Asian', 'Hispanic', 'North American Native']
            [list_position(['1', '2', '3', '4', '5', '6'], bene_race_cd)] AS bene_race,
        regexp_full_match(bene_esrd_ind, ' *[Yy] *') AS bene_esrd_ind,
        try_cast(regexp_extract(COLUMNS('state|county|_mons$|^plan'), '^ *([+-]?\d+) *$', 1)
            AS SMALLINT),
        COLUMNS(lambda c: c LIKE 'sp%' AND c <> 'sp_state_code') = '1',
        CASE WHEN regexp_full_match(COLUMNS('_(ip|op|car)$'),
            ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             THEN try_cast(trim(COLUMNS('_(ip|op|car)$')) AS DECIMAL(12, 2)) ELSE 0 END,
        _row_hash
    FROM candidates
)
SELECT * EXCLUDE (amounts),
    CASE WHEN desynpuf_id IS NULL THEN 'null key'
         WHEN list_count(amounts) < len(amounts) THEN 'amount out of range'
         WHEN bene_death_dt < bene_birth_dt THEN 'bene_death_dt < bene_birth_dt'
    END AS _rejection_reason
FROM (SELECT *, [*COLUMNS('_(ip|op|car)$')] AS amounts FROM typed)
