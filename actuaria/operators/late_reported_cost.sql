-- Eligible services and spend per service year and rule, with the part reported later.
SELECT year(service_date) AS service_year, rule_code, count(*) AS services,
  CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
  count(*) FILTER (WHERE report_year > year(service_date)) AS late_services,
  CAST(sum(amount) FILTER (WHERE report_year > year(service_date)) AS DECIMAL(28,2)) AS late_amount
FROM claims
WHERE record_type IN (2, 5) AND regime = 'C'
  AND insurer_code IN ('EPS002','EPS005','EPS008','EPS010','EPS012','EPS017','EPS018','EPS037')
  AND service_date >= DATE '2018-01-01' AND service_date < DATE '2023-01-01'
GROUP BY ALL
