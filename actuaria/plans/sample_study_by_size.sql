-- The flagship study drawn independently per sample size.
WITH sizes AS (SELECT * FROM (VALUES {sizes}) t(m)),
picked AS (
  SELECT claims.*, sizes.m, row_number() OVER (PARTITION BY m, report_year, id_type, id_number ORDER BY md5(concat_ws('/', ('{seed}' || '-' || CAST(m AS VARCHAR)), 'row', CASE WHEN claim_id IS NULL THEN 'N' ELSE length(CAST(claim_id AS VARCHAR)) || ':' || CAST(claim_id AS VARCHAR) END))) AS rn
  FROM claims, sizes WHERE report_year IN (2018, 2019, 2020, 2021, 2022) AND record_type IN (2, 5) AND regime = 'C' AND insurer_code IN ('EPS002','EPS005','EPS008','EPS010','EPS012','EPS017','EPS018','EPS037')
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY m, report_year
    ORDER BY md5(concat_ws('/', ('{seed}' || '-' || CAST(m AS VARCHAR)), 'person', CASE WHEN report_year IS NULL THEN 'N' ELSE length(CAST(report_year AS VARCHAR)) || ':' || CAST(report_year AS VARCHAR) END, CASE WHEN id_type IS NULL THEN 'N' ELSE length(CAST(id_type AS VARCHAR)) || ':' || CAST(id_type AS VARCHAR) END, CASE WHEN id_number IS NULL THEN 'N' ELSE length(CAST(id_number AS VARCHAR)) || ':' || CAST(id_number AS VARCHAR) END)), id_type NULLS FIRST, id_number NULLS FIRST) AS pr
  FROM picked WHERE rn = 1
),
sample AS (SELECT * FROM ranked WHERE pr <= m)
SELECT CAST(m AS BIGINT) AS sample_size, make_date(report_year, 1, 1) AS year_start, insurer_code, insurer_name, regime, activity_code, activity_name, activity_desc, rule_code, rule_name,
  CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount, count(rule_code) AS frequency
FROM sample GROUP BY ALL
