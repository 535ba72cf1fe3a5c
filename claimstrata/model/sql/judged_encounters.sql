-- All encounters, typed and numbered in the order of their digest, with the reason for a rejection.
WITH trimmed AS (
    SELECT row_number() OVER (ORDER BY sha256(to_json([*COLUMNS(r.*)]))) AS encounter_id,
        nullif(trim(COLUMNS(r.*), ' '), ''), _row_hash
    FROM hospital_encounters r JOIN hash_of_row ON whole_row = to_json(r)
)
SELECT encounter_id, name AS patient_name,
    try_cast(regexp_extract(age, '^[+-]?\d+$') AS SMALLINT) AS patient_age,
    gender AS patient_gender, blood_type, medical_condition,
    try_cast(regexp_extract(date_of_admission, '^\d{4}-\d\d-\d\d$') AS DATE) AS admission_dt,
    try_cast(regexp_extract(discharge_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS discharge_dt,
    admission_type,
    try_cast(regexp_extract(room_number, '^[+-]?\d+$') AS SMALLINT) AS room_number,
    doctor, hospital, insurance_provider,
    CASE WHEN regexp_full_match(billing_amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
         THEN try_cast(billing_amount AS DECIMAL(12, 2)) ELSE 0 END AS billing_amt,
    medication, test_results, _row_hash,
    CASE WHEN date_of_admission IS NOT NULL AND admission_dt IS NULL
              OR discharge_date IS NOT NULL AND discharge_dt IS NULL THEN 'unreadable date'
         WHEN billing_amt IS NULL THEN 'amount out of range'
         WHEN discharge_dt < admission_dt THEN 'discharge_dt < admission_dt'
    END AS _rejection_reason
FROM trimmed
