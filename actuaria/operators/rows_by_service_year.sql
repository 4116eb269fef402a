-- Rows per calendar year of service.
SELECT year(service_date) AS service_year, count(*) AS row_count FROM claims GROUP BY ALL
