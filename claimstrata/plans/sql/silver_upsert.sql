SELECT * EXCLUDE (delivery_no, _rejection_reason),
    CASE WHEN min(delivery_no) OVER fill = 2 THEN 'inserted'
         WHEN count(DISTINCT _row_hash) OVER fill = 2 THEN 'updated'
         ELSE 'kept' END AS merge_action
FROM judged_prescriptions WHERE _rejection_reason IS NULL
WINDOW fill AS (PARTITION BY pde_id)
QUALIFY delivery_no = max(delivery_no) OVER fill
