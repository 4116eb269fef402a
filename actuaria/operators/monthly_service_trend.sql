-- Monthly eligible services and spend per rule, by date of service.
SELECT CAST(date_trunc('month', service_date) AS DATE) AS service_month, rule_code, count(*) AS services, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM claims WHERE record_type IN (2, 5) AND regime = 'C' AND insurer_code IN ('EPS002','EPS005','EPS008','EPS010','EPS012','EPS017','EPS018','EPS037') AND service_date >= DATE '2018-01-01' AND service_date < DATE '2023-01-01' GROUP BY ALL
