-- Per study year and rule: the smallest amount whose share at or below reaches 50%, 90% and 99%.
WITH e AS (
  SELECT * FROM claims
  WHERE report_year IN (2018, 2019, 2020, 2021, 2022) AND record_type IN (2, 5) AND regime = 'C'
    AND insurer_code IN ('EPS002','EPS005','EPS008','EPS010','EPS012','EPS017','EPS018','EPS037')
    AND amount IS NOT NULL
),
r AS (
  SELECT report_year, rule_code, amount,
    row_number() OVER (PARTITION BY report_year, rule_code ORDER BY amount) AS k,
    count(*) OVER (PARTITION BY report_year, rule_code) AS c
  FROM e
)
SELECT report_year, rule_code, any_value(c) AS amounts,
  max(amount) FILTER (WHERE k = greatest(1, ceil(0.5 * c))) AS p50,
  max(amount) FILTER (WHERE k = greatest(1, ceil(0.9 * c))) AS p90,
  max(amount) FILTER (WHERE k = greatest(1, ceil(0.99 * c))) AS p99
FROM r GROUP BY report_year, rule_code
