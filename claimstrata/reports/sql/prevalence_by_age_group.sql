SELECT if(age_2008 < 0, 'Unknown', ['Under 65', '65–69', '70–74', '75–79', '80–84', '85+']
        [least(6, greatest(1, age_2008 // 5 - 11))]) AS age_group,
    (row_number() OVER (ORDER BY min(age_2008)))::INTEGER AS sort_order,
    count(*) AS beneficiary_count,
    (round(1000 * count_if(COLUMNS('^has_(diabetes|heart_failure|copd|ami|stroke|depression|ckd)'))
        / count(*)) / 10)::DECIMAL(4, 1) AS "pct_\1"
FROM dim_beneficiary WHERE age_2008 IS NOT NULL GROUP BY 1
