-- Flagship study: n eligible people per year, one claim each, detailed summary.
WITH eligible AS (
  SELECT * FROM claims
  WHERE report_year IN (2018, 2019, 2020, 2021, 2022)
    AND record_type IN (2, 5) AND regime = 'C'
    AND insurer_code IN ('EPS002','EPS005','EPS008','EPS010','EPS012','EPS017','EPS018','EPS037')
),
picked AS (
  SELECT *, row_number() OVER (
    PARTITION BY report_year, id_type, id_number
    ORDER BY md5(concat_ws('/', '{seed}', 'row',
      CASE WHEN claim_id IS NULL THEN 'N' ELSE length(claim_id) || ':' || claim_id END))
  ) AS rn
  FROM eligible
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY report_year
    ORDER BY md5(concat_ws('/', '{seed}', 'person',
      length(CAST(report_year AS VARCHAR)) || ':' || CAST(report_year AS VARCHAR),
      CASE WHEN id_type IS NULL THEN 'N' ELSE length(id_type) || ':' || id_type END,
      CASE WHEN id_number IS NULL THEN 'N' ELSE length(id_number) || ':' || id_number END)),
      id_type NULLS FIRST, id_number NULLS FIRST
  ) AS pr
  FROM picked WHERE rn = 1
)
SELECT make_date(report_year, 1, 1) AS year_start, insurer_code, insurer_name, regime,
       activity_code, activity_name, activity_desc, rule_code, rule_name,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount, count(rule_code) AS frequency
FROM ranked WHERE pr <= {n}
GROUP BY ALL
