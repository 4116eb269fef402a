-- People on more than one row of the one-claim sample.
WITH picked AS (
  SELECT *, row_number() OVER (PARTITION BY report_year, id_type, id_number ORDER BY md5(concat_ws('/', '{seed}', 'row', CASE WHEN claim_id IS NULL THEN 'N' ELSE length(CAST(claim_id AS VARCHAR)) || ':' || CAST(claim_id AS VARCHAR) END))) AS rn
  FROM claims WHERE report_year IN (2018, 2019, 2020, 2021, 2022) AND record_type IN (2, 5) AND regime = 'C' AND insurer_code IN ('EPS002','EPS005','EPS008','EPS010','EPS012','EPS017','EPS018','EPS037') 
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY report_year
    ORDER BY md5(concat_ws('/', '{seed}', 'person', CASE WHEN report_year IS NULL THEN 'N' ELSE length(CAST(report_year AS VARCHAR)) || ':' || CAST(report_year AS VARCHAR) END, CASE WHEN id_type IS NULL THEN 'N' ELSE length(CAST(id_type AS VARCHAR)) || ':' || CAST(id_type AS VARCHAR) END, CASE WHEN id_number IS NULL THEN 'N' ELSE length(CAST(id_number AS VARCHAR)) || ':' || CAST(id_number AS VARCHAR) END)), id_type NULLS FIRST, id_number NULLS FIRST) AS pr
  FROM picked WHERE rn = 1
),
sample AS (SELECT * FROM ranked WHERE pr <= {n})
SELECT report_year, id_type, id_number, count(*) AS row_count FROM sample GROUP BY ALL HAVING count(*) > 1
