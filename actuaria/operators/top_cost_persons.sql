-- Hundred people with the highest eligible annual spend per year.
WITH e AS (SELECT * FROM claims WHERE report_year IN (2018, 2019, 2020, 2021, 2022) AND record_type IN (2, 5) AND regime = 'C' AND insurer_code IN ('EPS002','EPS005','EPS008','EPS010','EPS012','EPS017','EPS018','EPS037')),
t AS (SELECT report_year, id_type, id_number, count(*) AS services, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount FROM e GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY report_year
        ORDER BY total_amount DESC, id_type NULLS FIRST, id_number NULLS FIRST) AS INTEGER) AS rank
      FROM t WHERE total_amount IS NOT NULL)
SELECT report_year, rank, id_type, id_number, services, total_amount FROM r WHERE rank <= 100
