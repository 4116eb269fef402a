-- Smallest doubling sample size whose mean annual spend is within 2% of the population's.
WITH e AS (SELECT * FROM claims WHERE report_year IN (2018, 2019, 2020, 2021, 2022) AND record_type IN (2, 5) AND regime = 'C' AND insurer_code IN ('EPS002','EPS005','EPS008','EPS010','EPS012','EPS017','EPS018','EPS037')),
per AS (SELECT report_year, id_type, id_number, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS spend FROM e GROUP BY ALL),
r AS (SELECT *, row_number() OVER w AS rank, sum(spend) OVER w AS upto, count(*) OVER (PARTITION BY report_year) AS n_all,
        sum(spend) OVER (PARTITION BY report_year) AS total
      FROM per WINDOW w AS (PARTITION BY report_year ORDER BY md5(concat_ws('/', '{seed}', 'person', CASE WHEN report_year IS NULL THEN 'N' ELSE length(CAST(report_year AS VARCHAR)) || ':' || CAST(report_year AS VARCHAR) END, CASE WHEN id_type IS NULL THEN 'N' ELSE length(CAST(id_type AS VARCHAR)) || ':' || CAST(id_type AS VARCHAR) END, CASE WHEN id_number IS NULL THEN 'N' ELSE length(CAST(id_number AS VARCHAR)) || ':' || CAST(id_number AS VARCHAR) END)), id_type NULLS FIRST, id_number NULLS FIRST
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
steps AS (SELECT report_year, rank AS sample_size, total / n_all AS population_mean, upto / rank AS sample_mean, n_all
          FROM r WHERE (rank % 100 = 0 AND bit_count(CAST(rank / 100 AS BIGINT)) = 1 AND rank < n_all) OR rank = n_all),
ok AS (SELECT report_year, min(sample_size) AS sample_size FROM steps
       WHERE abs(sample_mean - population_mean) <= 0.02 * abs(population_mean) OR sample_size = n_all GROUP BY ALL)
SELECT s.report_year, CAST(s.sample_size AS BIGINT) AS sample_size, s.population_mean, s.sample_mean,
  CASE WHEN s.population_mean <> 0 THEN (s.sample_mean - s.population_mean) / s.population_mean END AS relative_error
FROM steps s JOIN ok USING (report_year, sample_size)
