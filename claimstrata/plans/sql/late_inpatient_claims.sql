-- The valid resent stay claims whose key silver does not hold.
SELECT * FROM judged_inpatient ANTI JOIN silver_inpatient_claims USING (clm_id, segment)
WHERE delivery_no = 2 AND _rejection_reason IS NULL
