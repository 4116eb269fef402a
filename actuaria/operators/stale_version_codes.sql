-- Raw services coded with a version other than the one in force.
WITH v AS (
  SELECT code_201802 AS code, 'code_201802' AS ver FROM crosswalk
  UNION SELECT code_202001, 'code_202001' FROM crosswalk
  UNION SELECT code_202101, 'code_202101' FROM crosswalk
  UNION SELECT code_202202, 'code_202202' FROM crosswalk
),
r AS (
  SELECT *, year(service_date) AS sy,
    CASE year(service_date) WHEN 2018 THEN 'code_201802' WHEN 2019 THEN 'code_201802' WHEN 2020 THEN 'code_202001'
      WHEN 2021 THEN 'code_202101' ELSE 'code_202202' END AS force
  FROM claims_raw WHERE year(service_date) BETWEEN 2018 AND 2022
),
f AS (
  SELECT sy, amount,
    NOT EXISTS (SELECT 1 FROM v WHERE v.code = r.activity_code AND v.ver = r.force)
    AND EXISTS (SELECT 1 FROM v WHERE v.code = r.activity_code AND v.ver <> r.force) AS stale
  FROM r
)
SELECT sy AS service_year, count(*) FILTER (WHERE stale) AS stale_rows,
  CAST(sum(amount) FILTER (WHERE stale) AS DECIMAL(28,2)) AS stale_amount, count(*) AS all_rows
FROM f GROUP BY ALL
