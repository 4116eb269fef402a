-- Use rate per thousand members and cost per use for each rule.
WITH e AS (SELECT * FROM claims WHERE report_year IN (2018, 2019, 2020, 2021, 2022) AND record_type IN (2, 5) AND regime = 'C' AND insurer_code IN ('EPS002','EPS005','EPS008','EPS010','EPS012','EPS017','EPS018','EPS037')), members AS (SELECT report_year, count(*) AS members FROM (SELECT DISTINCT report_year, id_type, id_number FROM e) GROUP BY ALL)
SELECT e.report_year, rule_code, count(*) AS frequency, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
  CASE WHEN count(amount) > 0 THEN CAST(sum(amount) AS DOUBLE) / count(amount) END AS severity,
  1000.0 * count(*) / any_value(m.members) AS rate_per_thousand
FROM e JOIN members m ON m.report_year = e.report_year WHERE rule_code IS NOT NULL GROUP BY e.report_year, rule_code
