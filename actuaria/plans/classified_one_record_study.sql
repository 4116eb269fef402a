-- Classify, draw n people per report year with one classified row each, summarise by canonical code.
WITH classified AS (
  SELECT c.claim_id, c.id_type, c.id_number, c.insurer_code, c.report_year, c.regime, c.activity_code, c.amount,
         c.service_date, x.canonical_code, coalesce(x.rule_code, 'Medicamentos y otros procedimientos') AS rule_code,
         coalesce(x.rule_name, 'Medicamentos y otros procedimientos') AS rule_name
  FROM claims_raw c
  LEFT JOIN crosswalk x
    ON c.activity_code IN (x.code_201802, x.code_202001, x.code_202101, x.code_202202)
  WHERE c.service_date >= DATE '2018-01-01' AND c.service_date < DATE '2023-01-01'
),
c AS (SELECT * FROM classified WHERE report_year IN (2020, 2021, 2022)),
picked AS (SELECT *, row_number() OVER (PARTITION BY report_year, id_type, id_number
    ORDER BY md5(concat_ws('/', '{seed}', 'row', CASE WHEN claim_id IS NULL THEN 'N' ELSE length(CAST(claim_id AS VARCHAR)) || ':' || CAST(claim_id AS VARCHAR) END, CASE WHEN canonical_code IS NULL THEN 'N' ELSE length(CAST(canonical_code AS VARCHAR)) || ':' || CAST(canonical_code AS VARCHAR) END)), rule_code, rule_name) AS rn FROM c),
ranked AS (SELECT *, row_number() OVER (PARTITION BY report_year
    ORDER BY md5(concat_ws('/', '{seed}', 'person', CASE WHEN report_year IS NULL THEN 'N' ELSE length(CAST(report_year AS VARCHAR)) || ':' || CAST(report_year AS VARCHAR) END, CASE WHEN id_type IS NULL THEN 'N' ELSE length(CAST(id_type AS VARCHAR)) || ':' || CAST(id_type AS VARCHAR) END, CASE WHEN id_number IS NULL THEN 'N' ELSE length(CAST(id_number AS VARCHAR)) || ':' || CAST(id_number AS VARCHAR) END)), id_type NULLS FIRST, id_number NULLS FIRST) AS pr FROM picked WHERE rn = 1)
SELECT make_date(report_year, 1, 1) AS year_start, insurer_code, regime, rule_code, canonical_code, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount, count(rule_code) AS frequency
FROM ranked WHERE pr <= {history_n} GROUP BY ALL
