-- The date dimension for the dates in the daily reports.
SELECT strftime(day, '%Y-%m-%d') AS date_key, day AS full_date, year(day)::INTEGER AS year,
    'Q' || quarter(day) AS quarter, 'Q' || quarter(day) || ' ' || year(day) AS quarter_label,
    month(day)::INTEGER AS month, monthname(day) AS month_name, week(day)::INTEGER AS week_of_year,
    isoyear(day)::INTEGER AS iso_year, (isodow(day) - 1)::INTEGER AS day_of_week,
    dayname(day) AS day_name, isodow(day) > 5 AS is_weekend, day = last_day(day) AS is_month_end
FROM (SELECT DISTINCT stock_date AS day FROM daily_inventory)
