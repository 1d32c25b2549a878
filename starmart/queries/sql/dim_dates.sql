SELECT strftime(date, '%Y%m%d')::BIGINT AS date_id, date, day(date) AS day, month(date) AS month,
       year(date) AS year, quarter(date) AS quarter
FROM ${date_spine}
