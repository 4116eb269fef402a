-- Arrivals per UTC load day and report year, with rows loaded two or more calendar years late.
SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS load_date, report_year, count(*) AS row_count,
  CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
  count(*) FILTER (WHERE year(timezone('UTC', loaded_at)) - report_year >= 2) AS late_rows
FROM claims GROUP BY ALL
