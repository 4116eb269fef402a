-- Detailed summary of all eligible rows of the people the flagship study draws.
WITH e AS (SELECT * FROM claims WHERE report_year IN (2018, 2019, 2020, 2021, 2022) AND record_type IN (2, 5) AND regime = 'C' AND insurer_code IN ('EPS002','EPS005','EPS008','EPS010','EPS012','EPS017','EPS018','EPS037')),
people AS (SELECT DISTINCT report_year, id_type, id_number FROM e),
drawn AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY report_year
    ORDER BY md5(concat_ws('/', '{seed}', 'person', CASE WHEN report_year IS NULL THEN 'N' ELSE length(CAST(report_year AS VARCHAR)) || ':' || CAST(report_year AS VARCHAR) END, CASE WHEN id_type IS NULL THEN 'N' ELSE length(CAST(id_type AS VARCHAR)) || ':' || CAST(id_type AS VARCHAR) END, CASE WHEN id_number IS NULL THEN 'N' ELSE length(CAST(id_number AS VARCHAR)) || ':' || CAST(id_number AS VARCHAR) END)), id_type NULLS FIRST, id_number NULLS FIRST) AS pr FROM people) WHERE pr <= {n}
)
SELECT make_date(report_year, 1, 1) AS year_start, insurer_code, insurer_name, regime, activity_code, activity_name, activity_desc, rule_code, rule_name, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount, count(rule_code) AS frequency
FROM e WHERE EXISTS (SELECT 1 FROM drawn d WHERE d.report_year = e.report_year
  AND d.id_type IS NOT DISTINCT FROM e.id_type AND d.id_number IS NOT DISTINCT FROM e.id_number)
GROUP BY ALL
