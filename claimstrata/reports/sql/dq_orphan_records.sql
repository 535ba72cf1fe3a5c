SELECT source_name, desynpuf_id, count(*) AS record_count,
    (desynpuf_id IN (SELECT desynpuf_id FROM quarantine_beneficiary)) IS TRUE AS in_quarantine
FROM (SELECT claim_type AS source_name, desynpuf_id FROM silver_claims
      UNION ALL SELECT 'prescription', desynpuf_id FROM silver_prescriptions)
ANTI JOIN silver_beneficiary USING (desynpuf_id) GROUP BY 1, 2
