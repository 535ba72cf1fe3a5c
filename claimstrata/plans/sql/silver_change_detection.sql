WITH versions AS (
    SELECT delivery_no, clm_id, segment, _row_hash,
        to_json(row(*COLUMNS(* EXCLUDE (delivery_no, _row_hash, icd9_dgns_cd, icd9_prcdr_cd,
            hcpcs_cd))))
            AS scalars,
        json_extract_string(scalars, '$[*]') || icd9_dgns_cd || icd9_prcdr_cd || hcpcs_cd AS fields
    FROM judged_inpatient WHERE _rejection_reason IS NULL
)
SELECT clm_id, segment,
    CASE WHEN a._row_hash = b._row_hash THEN 'unchanged' WHEN a._row_hash <> b._row_hash
        THEN 'update'
         WHEN b._row_hash IS NULL THEN 'not resent' ELSE 'insert' END AS change_type,
    a._row_hash AS old_hash, b._row_hash AS new_hash,
    if(a.fields IS NULL OR b.fields IS NULL, NULL,
       len(list_filter(a.fields, lambda value, i: value IS DISTINCT FROM b.fields[i])))::INTEGER
        AS changed_columns
FROM (FROM versions WHERE delivery_no = 1) a
FULL JOIN (FROM versions WHERE delivery_no = 2) b USING (clm_id, segment)
