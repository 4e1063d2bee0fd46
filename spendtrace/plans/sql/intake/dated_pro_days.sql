-- Professional-network rows with their date, which is null when incomplete or impossible.
SELECT *, CASE WHEN start_year BETWEEN 1 AND 9999 THEN try(make_date(start_year, start_month, start_day)) END AS day
FROM pro_days
