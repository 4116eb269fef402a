-- Activity codes holding at least one percent of a year's eligible rows (exact counts).
WITH e AS (SELECT * FROM claims WHERE report_year IN (2018, 2019, 2020, 2021, 2022) AND record_type IN (2, 5) AND regime = 'C' AND insurer_code IN ('EPS002','EPS005','EPS008','EPS010','EPS012','EPS017','EPS018','EPS037')),
t AS (SELECT report_year, activity_code, count(*) AS approx_services, sum(count(*)) OVER (PARTITION BY report_year) AS total
      FROM e GROUP BY report_year, activity_code)
SELECT report_year, activity_code, approx_services FROM t WHERE activity_code IS NOT NULL AND approx_services >= 0.01 * total
