-- The columns of each staging table, by position.
SELECT table_name, column_name, ordinal_position AS position
FROM information_schema.columns
WHERE table_name SIMILAR TO 'beneficiary_20(08|09|10)|(inpatient|outpatient|carrier)_claims'
   OR table_name IN ('prescription_drug_events', 'hospital_encounters')
