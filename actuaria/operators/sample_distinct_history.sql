-- Full-history sample with identical rows collapsed.
WITH roster AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY report_year
      ORDER BY md5(concat_ws('/', '{seed}', 'person', CASE WHEN report_year IS NULL THEN 'N' ELSE length(CAST(report_year AS VARCHAR)) || ':' || CAST(report_year AS VARCHAR) END, CASE WHEN id_type IS NULL THEN 'N' ELSE length(CAST(id_type AS VARCHAR)) || ':' || CAST(id_type AS VARCHAR) END, CASE WHEN id_number IS NULL THEN 'N' ELSE length(CAST(id_number AS VARCHAR)) || ':' || CAST(id_number AS VARCHAR) END)), id_type NULLS FIRST, id_number NULLS FIRST) AS pr
    FROM (SELECT DISTINCT report_year, id_type, id_number FROM claims WHERE report_year IN (2018, 2019, 2020, 2021, 2022)))
  WHERE pr <= {history_n}
)
SELECT DISTINCT make_date(c.report_year, 1, 1) AS year_start, c.report_year, c.id_type, c.id_number, c.insurer_code, c.regime, c.activity_code, c.amount, c.service_date, c.rule_code, c.rule_name
FROM claims c JOIN roster r ON c.report_year = r.report_year AND c.id_type = r.id_type AND c.id_number = r.id_number
