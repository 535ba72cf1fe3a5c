SELECT gender, count(*) AS beneficiary_count,
    (round(1000 * count_if(
            COLUMNS('^has_(diabetes|heart_failure|copd|ami|stroke|cancer|depression|ckd)'))
        / count(*)) / 10)::DECIMAL(4, 1) AS "pct_\1"
FROM dim_beneficiary WHERE gender IS NOT NULL GROUP BY gender
