-- Per sample size, year and rule: the rule's spend share in the one-claim sample against the population's.
WITH e AS (SELECT * FROM claims WHERE report_year IN (2018, 2019, 2020, 2021, 2022) AND record_type IN (2, 5) AND regime = 'C' AND insurer_code IN ('EPS002','EPS005','EPS008','EPS010','EPS012','EPS017','EPS018','EPS037')), sizes AS (SELECT * FROM (VALUES {sizes}) t(m)),
picked AS (
  SELECT claims.*, sizes.m, row_number() OVER (PARTITION BY m, report_year, id_type, id_number ORDER BY md5(concat_ws('/', ('{seed}' || '-' || CAST(m AS VARCHAR)), 'row', CASE WHEN claim_id IS NULL THEN 'N' ELSE length(CAST(claim_id AS VARCHAR)) || ':' || CAST(claim_id AS VARCHAR) END))) AS rn
  FROM claims, sizes WHERE report_year IN (2018, 2019, 2020, 2021, 2022) AND record_type IN (2, 5) AND regime = 'C' AND insurer_code IN ('EPS002','EPS005','EPS008','EPS010','EPS012','EPS017','EPS018','EPS037')
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY m, report_year
    ORDER BY md5(concat_ws('/', ('{seed}' || '-' || CAST(m AS VARCHAR)), 'person', CASE WHEN report_year IS NULL THEN 'N' ELSE length(CAST(report_year AS VARCHAR)) || ':' || CAST(report_year AS VARCHAR) END, CASE WHEN id_type IS NULL THEN 'N' ELSE length(CAST(id_type AS VARCHAR)) || ':' || CAST(id_type AS VARCHAR) END, CASE WHEN id_number IS NULL THEN 'N' ELSE length(CAST(id_number AS VARCHAR)) || ':' || CAST(id_number AS VARCHAR) END)), id_type NULLS FIRST, id_number NULLS FIRST) AS pr
  FROM picked WHERE rn = 1
),
sample AS (SELECT * FROM ranked WHERE pr <= m),
ps AS (SELECT report_year, rule_code, sum(amount) AS s FROM e GROUP BY ALL),
pop AS (SELECT sizes.m, report_year, rule_code,
          CASE WHEN sum(s) OVER (PARTITION BY sizes.m, report_year) <> 0
               THEN CAST(s AS DOUBLE) / CAST(sum(s) OVER (PARTITION BY sizes.m, report_year) AS DOUBLE) END AS population_share
        FROM ps, sizes),
ss AS (SELECT m, report_year, rule_code, sum(amount) AS s FROM sample GROUP BY ALL),
smp AS (SELECT m, report_year, rule_code,
          CASE WHEN sum(s) OVER (PARTITION BY m, report_year) <> 0
               THEN CAST(s AS DOUBLE) / CAST(sum(s) OVER (PARTITION BY m, report_year) AS DOUBLE) END AS sample_share
        FROM ss)
SELECT CAST(coalesce(p.m, s.m) AS BIGINT) AS sample_size, coalesce(p.report_year, s.report_year) AS report_year,
  coalesce(p.rule_code, s.rule_code) AS rule_code, p.population_share, s.sample_share,
  coalesce(s.sample_share, 0) - coalesce(p.population_share, 0) AS share_error
FROM pop p FULL JOIN smp s ON p.m = s.m AND p.report_year = s.report_year AND p.rule_code IS NOT DISTINCT FROM s.rule_code
