-- One-claim sample spend against the full spend of the same people.
WITH e AS (SELECT * FROM claims WHERE report_year IN (2018, 2019, 2020, 2021, 2022) AND record_type IN (2, 5) AND regime = 'C' AND insurer_code IN ('EPS002','EPS005','EPS008','EPS010','EPS012','EPS017','EPS018','EPS037')),
picked AS (
  SELECT *, row_number() OVER (PARTITION BY report_year, id_type, id_number ORDER BY md5(concat_ws('/', '{seed}', 'row', CASE WHEN claim_id IS NULL THEN 'N' ELSE length(CAST(claim_id AS VARCHAR)) || ':' || CAST(claim_id AS VARCHAR) END))) AS rn
  FROM claims WHERE report_year IN (2018, 2019, 2020, 2021, 2022) AND record_type IN (2, 5) AND regime = 'C' AND insurer_code IN ('EPS002','EPS005','EPS008','EPS010','EPS012','EPS017','EPS018','EPS037') 
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY report_year
    ORDER BY md5(concat_ws('/', '{seed}', 'person', CASE WHEN report_year IS NULL THEN 'N' ELSE length(CAST(report_year AS VARCHAR)) || ':' || CAST(report_year AS VARCHAR) END, CASE WHEN id_type IS NULL THEN 'N' ELSE length(CAST(id_type AS VARCHAR)) || ':' || CAST(id_type AS VARCHAR) END, CASE WHEN id_number IS NULL THEN 'N' ELSE length(CAST(id_number AS VARCHAR)) || ':' || CAST(id_number AS VARCHAR) END)), id_type NULLS FIRST, id_number NULLS FIRST) AS pr
  FROM picked WHERE rn = 1
),
sample AS (SELECT * FROM ranked WHERE pr <= {n}),
one AS (SELECT report_year, count(*) AS sampled_people, CAST(sum(amount) AS DECIMAL(28,2)) AS one_record_total FROM sample GROUP BY ALL),
full_rows AS (SELECT e.* FROM e WHERE EXISTS (SELECT 1 FROM sample s WHERE s.report_year = e.report_year
  AND s.id_type IS NOT DISTINCT FROM e.id_type AND s.id_number IS NOT DISTINCT FROM e.id_number)),
f AS (SELECT report_year, CAST(sum(amount) AS DECIMAL(28,2)) AS full_total, count(*) AS full_services FROM full_rows GROUP BY ALL)
SELECT one.report_year, sampled_people, one_record_total, full_total, coalesce(full_services, 0) AS full_services,
  CASE WHEN one_record_total <> 0 THEN CAST(full_total AS DOUBLE) / CAST(one_record_total AS DOUBLE) END AS ratio
FROM one LEFT JOIN f USING (report_year)
