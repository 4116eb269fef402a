-- sample_vs_population for each candidate sample size.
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
p AS (SELECT report_year, CAST(sum(amount) AS DECIMAL(28,2)) AS population_total FROM e GROUP BY ALL),
pp AS (SELECT report_year, count(*) AS population_people FROM (SELECT DISTINCT report_year, id_type, id_number FROM e) GROUP BY ALL),
pop AS (SELECT sizes.m, report_year, population_people, population_total FROM p JOIN pp USING (report_year), sizes),
s AS (SELECT m, report_year, count(*) AS sample_people, CAST(sum(amount) AS DECIMAL(28,2)) AS sample_total FROM sample GROUP BY ALL)
SELECT CAST(p.m AS BIGINT) AS sample_size, p.report_year, p.population_people, p.population_total, coalesce(s.sample_people, 0) AS sample_people, s.sample_total,
  CASE WHEN s.sample_people > 0 THEN CAST(s.sample_total AS DOUBLE) * p.population_people / s.sample_people END AS expanded_total,
  CASE WHEN s.sample_people > 0 AND p.population_total <> 0 THEN
    (CAST(s.sample_total AS DOUBLE) * p.population_people / s.sample_people - CAST(p.population_total AS DOUBLE)) / CAST(p.population_total AS DOUBLE) END AS relative_error
FROM pop p LEFT JOIN s ON s.m = p.m AND s.report_year = p.report_year
