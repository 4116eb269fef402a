-- People, services and spend per study year and insurer.
WITH e AS (SELECT * FROM claims WHERE report_year IN (2018, 2019, 2020, 2021, 2022) AND record_type IN (2, 5) AND regime = 'C' AND insurer_code IN ('EPS002','EPS005','EPS008','EPS010','EPS012','EPS017','EPS018','EPS037')),
p AS (SELECT report_year, insurer_code, count(*) AS people FROM (SELECT DISTINCT report_year, insurer_code, id_type, id_number FROM e) GROUP BY ALL),
t AS (SELECT report_year, insurer_code, count(*) AS services, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount FROM e GROUP BY ALL)
SELECT report_year, insurer_code, people, services, total_amount FROM t JOIN p USING (report_year, insurer_code)
