-- Fills of the first and the resent delivery, each judged on its own.
WITH delivered AS (
    SELECT 1 AS delivery_no, r FROM prescription_drug_events r
    UNION ALL SELECT 2, r FROM prescription_resent r
), candidates AS (
    SELECT delivery_no, r.*, _row_hash, r.pde_id IS NULL OR r.desynpuf_id IS NULL AS keyless,
        regexp_full_match(r.qty_dspnsd_num, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AS has_quantity
    FROM delivered JOIN hash_of_row ON whole_row = to_json(r)
    QUALIFY keyless OR row_number() OVER (PARTITION BY delivery_no, keyless,
        r.pde_id ORDER BY r) = 1
), typed AS (
    SELECT delivery_no, keyless, has_quantity, pde_id, desynpuf_id,
        try_strptime(regexp_extract(COLUMNS('_dt$'), '^ *(\d{8}) *$', 1), '%Y%m%d')::DATE,
        nullif(trim(prod_srvc_id, ' '), '') AS ndc,
        if(has_quantity, try_cast(trim(qty_dspnsd_num) AS DECIMAL(8, 2)), NULL) AS qty_dispensed,
        try_cast(regexp_extract(days_suply_num, '^ *([+-]?\d+) *$', 1) AS SMALLINT) AS days_supply,
        CASE WHEN regexp_full_match(COLUMNS('_amt$'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             THEN try_cast(trim(COLUMNS('_amt$')) AS DECIMAL(12, 2)) ELSE 0 END,
        _row_hash
    FROM candidates
)
SELECT * EXCLUDE (keyless, has_quantity),
    CASE WHEN keyless THEN 'null key'
         WHEN ptnt_pay_amt IS NULL OR tot_rx_cst_amt IS NULL
              OR has_quantity AND qty_dispensed IS NULL THEN 'amount out of range'
         WHEN least(ptnt_pay_amt, tot_rx_cst_amt) < 0 THEN 'negative cost amount'
    END AS _rejection_reason
FROM typed
