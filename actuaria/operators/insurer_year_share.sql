-- Each insurer's share of the year's eligible spend, and its people.
WITH e AS (SELECT * FROM claims WHERE report_year IN (2018, 2019, 2020, 2021, 2022) AND record_type IN (2, 5) AND regime = 'C' AND insurer_code IN ('EPS002','EPS005','EPS008','EPS010','EPS012','EPS017','EPS018','EPS037')),
t AS (SELECT report_year, insurer_code, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount FROM e GROUP BY ALL),
p AS (SELECT report_year, insurer_code, count(*) AS people FROM (SELECT DISTINCT report_year, insurer_code, id_type, id_number FROM e) GROUP BY ALL)
SELECT t.report_year, t.insurer_code, t.total_amount, p.people,
  CAST(t.total_amount AS DOUBLE) / CAST(sum(t.total_amount) OVER (PARTITION BY t.report_year) AS DOUBLE) AS spend_share
FROM t JOIN p USING (report_year, insurer_code)
