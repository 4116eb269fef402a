-- Year-over-year change in eligible spend per rule.
WITH t AS (SELECT rule_code, report_year, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount FROM claims
           WHERE report_year BETWEEN 2018 AND 2022 AND record_type IN (2, 5) AND regime = 'C' AND insurer_code IN ('EPS002','EPS005','EPS008','EPS010','EPS012','EPS017','EPS018','EPS037') GROUP BY ALL),
j AS (
  SELECT coalesce(a.rule_code, b.rule_code) AS rule_code, coalesce(a.report_year, b.report_year + 1) AS report_year,
         a.total_amount, b.total_amount AS previous_amount
  FROM t a FULL JOIN t b ON a.rule_code IS NOT DISTINCT FROM b.rule_code AND a.report_year = b.report_year + 1
)
SELECT rule_code, report_year, total_amount, previous_amount,
  CASE WHEN previous_amount <> 0 THEN CAST(total_amount AS DOUBLE) / CAST(previous_amount AS DOUBLE) - 1 END AS growth
FROM j WHERE report_year BETWEEN 2019 AND 2022
