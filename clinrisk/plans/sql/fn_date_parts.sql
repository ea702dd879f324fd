-- Calendar attributes of every distinct last-visit date.
SELECT full_date,
       CAST(year(full_date) AS INTEGER) AS year,
       CAST(month(full_date) AS INTEGER) AS month,
       CAST(day(full_date) AS INTEGER) AS day,
       CAST(weekofyear(full_date) AS INTEGER) AS week_of_year,
       CAST(dayofweek(full_date) AS INTEGER) AS day_of_week,
       strftime(full_date, '%b') AS month_name,
       strftime(full_date, '%a') AS day_name
FROM (SELECT DISTINCT CAST(ultima_visita AS DATE) AS full_date
      FROM raw_extra_information WHERE ultima_visita IS NOT NULL)
