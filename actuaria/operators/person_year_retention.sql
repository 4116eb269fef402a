-- Eligible people also eligible the year before.
WITH p AS (SELECT DISTINCT report_year, id_type, id_number FROM claims WHERE record_type IN (2, 5) AND regime = 'C' AND insurer_code IN ('EPS002','EPS005','EPS008','EPS010','EPS012','EPS017','EPS018','EPS037') AND report_year BETWEEN 2018 AND 2022),
f AS (SELECT a.report_year, EXISTS (SELECT 1 FROM p b WHERE b.report_year = a.report_year - 1
        AND b.id_type IS NOT DISTINCT FROM a.id_type AND b.id_number IS NOT DISTINCT FROM a.id_number) AS kept
      FROM p a WHERE a.report_year BETWEEN 2019 AND 2022)
SELECT report_year, count(*) AS people, count(*) FILTER (WHERE kept) AS retained,
  CAST(count(*) FILTER (WHERE kept) AS DOUBLE) / count(*) AS retention
FROM f GROUP BY ALL
