-- Annual eligible spend and use per person.
SELECT report_year, id_type, id_number, count(*) AS services, count(rule_code) AS classified_services,
  CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM claims WHERE report_year IN (2018, 2019, 2020, 2021, 2022) AND record_type IN (2, 5) AND regime = 'C' AND insurer_code IN ('EPS002','EPS005','EPS008','EPS010','EPS012','EPS017','EPS018','EPS037') GROUP BY ALL
