-- Spend and frequency of all classified raw services by canonical code.
WITH classified AS (
  SELECT c.claim_id, c.id_type, c.id_number, c.insurer_code, c.report_year, c.regime, c.activity_code, c.amount,
         c.service_date, x.canonical_code, coalesce(x.rule_code, 'Medicamentos y otros procedimientos') AS rule_code,
         coalesce(x.rule_name, 'Medicamentos y otros procedimientos') AS rule_name
  FROM claims_raw c
  LEFT JOIN crosswalk x
    ON c.activity_code IN (x.code_201802, x.code_202001, x.code_202101, x.code_202202)
  WHERE c.service_date >= DATE '2018-01-01' AND c.service_date < DATE '2023-01-01'
)
SELECT make_date(report_year, 1, 1) AS year_start, insurer_code, regime, rule_code, canonical_code, rule_name,
  CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount, count(rule_code) AS frequency
FROM classified GROUP BY ALL
