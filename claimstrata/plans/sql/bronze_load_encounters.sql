SELECT path AS source_path, fields[1] AS name, fields[2] AS age, fields[3] AS gender,
    fields[4] AS blood_type, fields[5] AS medical_condition, fields[6] AS date_of_admission,
    fields[7] AS doctor, fields[8] AS hospital, fields[9] AS insurance_provider,
    fields[10] AS billing_amount, fields[11] AS room_number, fields[12] AS admission_type,
    fields[13] AS discharge_date, fields[14] AS medication, fields[15] AS test_results
FROM loaded_records WHERE table_name = 'hospital_encounters'
