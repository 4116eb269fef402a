WITH m AS (
 SELECT DISTINCT * FROM memberships WHERE cover_year BETWEEN 2018 AND 2022 AND regime = 'C' AND id_number IS NOT NULL AND insurer_code IN ('EPS002','EPS005','EPS008','EPS010','EPS012','EPS017','EPS018','EPS037')),
c AS (
 SELECT DISTINCT claim_id, report_year y, id_type, id_number, amount FROM claims
 WHERE report_year BETWEEN 2018 AND 2022 AND record_type IN (2, 5) AND regime = 'C' AND insurer_code IN ('EPS002','EPS005','EPS008','EPS010','EPS012','EPS017','EPS018','EPS037')),
people AS (
 SELECT cover_year y, id_type, id_number, COALESCE(SUM(premium), 0)::DOUBLE p, md5('{seed}/person/4:' || cover_year || '/' || length(id_type) || ':' || id_type || '/' || length(id_number) || ':' || id_number) priority
 FROM m GROUP BY ALL),
drawn AS (
 SELECT *, COUNT(*) OVER (PARTITION BY y) members FROM people
 QUALIFY ROW_NUMBER() OVER (PARTITION BY y ORDER BY priority) <= {n}),
both_sums AS (
 SELECT d.y, d.members, p, COALESCE(a, 0)::DOUBLE a FROM drawn d LEFT JOIN (SELECT y, id_type, id_number, SUM(amount) a FROM c GROUP BY ALL) USING (y, id_type, id_number)),
ratios AS (SELECT y, SUM(a) / NULLIF(SUM(p), 0) r, COUNT(*) m, SUM(p) income, SUM(a) total FROM both_sums GROUP BY y)
SELECT y AS study_year, ANY_VALUE(members) AS members, ANY_VALUE(m) AS sampled_members, ANY_VALUE(income)::DECIMAL(28,2) AS premium_income,
 ANY_VALUE(total)::DECIMAL(28,2) AS total_amount, ANY_VALUE(r) AS ratio,
 SQRT((1 - ANY_VALUE(m) / ANY_VALUE(members)) * ANY_VALUE(m) / NULLIF(ANY_VALUE(m) - 1, 0) * SUM((a - r * p) * (a - r * p))) / ABS(ANY_VALUE(income)) AS standard_error
FROM both_sums JOIN ratios USING (y) GROUP BY y
