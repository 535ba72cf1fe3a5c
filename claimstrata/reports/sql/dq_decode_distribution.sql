SELECT bene_sex, bene_race, count(*) AS row_count FROM silver_beneficiary GROUP BY ALL
