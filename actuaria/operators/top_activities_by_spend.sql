-- Ten activity codes with the highest eligible spend per year.
WITH e AS (SELECT * FROM claims WHERE report_year IN (2018, 2019, 2020, 2021, 2022) AND record_type IN (2, 5) AND regime = 'C' AND insurer_code IN ('EPS002','EPS005','EPS008','EPS010','EPS012','EPS017','EPS018','EPS037')),
t AS (SELECT report_year, activity_code, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount, count(*) AS services
      FROM e WHERE activity_code IS NOT NULL GROUP BY ALL HAVING sum(amount) IS NOT NULL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY report_year ORDER BY total_amount DESC, activity_code) AS INTEGER) AS rank FROM t)
SELECT report_year, rank, activity_code, total_amount, services FROM r WHERE rank <= 10
