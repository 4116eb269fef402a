-- Report year against service year.
SELECT report_year, year(service_date) AS service_year, CAST(report_year - year(service_date) AS INTEGER) AS years_late,
  count(*) AS row_count, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM claims GROUP BY ALL
