SELECT held.pde_id, held._rejection_reason AS first_reason,
    CASE WHEN again.pde_id IS NULL THEN 'not resent'
         WHEN again._rejection_reason IS NULL THEN 'recovered' ELSE 'still rejected' END AS status,
    if(status = 'not resent', first_reason, again._rejection_reason) AS latest_reason,
    if(status = 'recovered', again._row_hash, NULL) AS _row_hash,
    if(status = 'recovered', again.tot_rx_cst_amt, NULL) AS tot_rx_cst_amt
FROM quarantine_prescriptions held
LEFT JOIN judged_prescriptions again
    ON again.pde_id = held.pde_id AND again.delivery_no = 2 AND again.desynpuf_id IS NOT NULL
WHERE held._rejection_reason <> 'null key'
