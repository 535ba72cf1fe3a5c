SELECT (row_number() OVER (ORDER BY moment))::INTEGER AS time_key, moment::DATE AS full_date,
    year(moment)::SMALLINT AS year, month(moment)::SMALLINT AS month,
    quarter(moment)::SMALLINT AS quarter, dayofweek(moment)::SMALLINT AS day_of_week,
    weekofyear(moment)::SMALLINT AS week_of_year
FROM range(DATE '2008-01-01', DATE '2011-01-01', INTERVAL 1 DAY) days(moment)
