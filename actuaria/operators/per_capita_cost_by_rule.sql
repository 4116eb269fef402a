-- Annual spend per eligible member for each rule.
WITH e AS (SELECT * FROM claims WHERE report_year IN (2018, 2019, 2020, 2021, 2022) AND record_type IN (2, 5) AND regime = 'C' AND insurer_code IN ('EPS002','EPS005','EPS008','EPS010','EPS012','EPS017','EPS018','EPS037')), members AS (SELECT report_year, count(*) AS members FROM (SELECT DISTINCT report_year, id_type, id_number FROM e) GROUP BY ALL),
t AS (SELECT report_year, rule_code, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount FROM e GROUP BY ALL),
u AS (SELECT report_year, rule_code, count(*) AS users FROM (SELECT DISTINCT report_year, rule_code, id_type, id_number FROM e) GROUP BY ALL)
SELECT t.report_year, t.rule_code, t.total_amount, u.users, m.members, CAST(t.total_amount AS DOUBLE) / m.members AS per_capita
FROM t JOIN u ON t.report_year = u.report_year AND t.rule_code IS NOT DISTINCT FROM u.rule_code
JOIN members m ON m.report_year = t.report_year
