-- The silver claims of all three types, known patient or not, with their own provider and payment.
SELECT 'inpatient' AS claim_type, *, prvdr_num AS biller, clm_pmt_amt AS paid
FROM silver_inpatient_claims
UNION ALL BY NAME
SELECT 'outpatient' AS claim_type, *, prvdr_num AS biller, clm_pmt_amt AS paid
FROM silver_outpatient_claims
UNION ALL BY NAME
SELECT 'carrier' AS claim_type, *, 1::SMALLINT AS segment, prf_physn_npi[1] AS biller,
    line_nch_pmt_amt[1] AS paid
FROM silver_carrier_claims
