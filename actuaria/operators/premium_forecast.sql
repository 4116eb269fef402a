WITH m AS (
 SELECT DISTINCT * FROM memberships WHERE cover_year BETWEEN 2018 AND 2022 AND regime = 'C' AND insurer_code IN ('EPS002','EPS005','EPS008','EPS010','EPS012','EPS017','EPS018','EPS037')
 AND id_number IS NOT NULL AND birth_date IS NOT NULL AND sex IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL),
c AS (
 SELECT DISTINCT claim_id, report_year y, id_type, id_number, rule_code, amount FROM claims
 WHERE report_year BETWEEN 2018 AND 2022 AND record_type IN (2, 5) AND regime = 'C' AND insurer_code IN ('EPS002','EPS005','EPS008','EPS010','EPS012','EPS017','EPS018','EPS037')),
covered AS (
 SELECT cover_year y, id_type, id_number, insurer_code, UNNEST(generate_series(GREATEST(start_date, make_date(cover_year, 1, 1)),
 LEAST(end_date, make_date(cover_year, 12, 31)), INTERVAL 1 DAY)) AS day FROM m),
years AS (SELECT y, COUNT(DISTINCT (id_type, id_number, day)) AS covered_days FROM covered GROUP BY y),
own AS (SELECT * FROM c WHERE y IN (SELECT y FROM years) AND (y, id_type, id_number) IN (SELECT cover_year, id_type, id_number FROM m)),
cost AS (
 SELECT r.rule_code, years.y, 365.0 * COALESCE(SUM(amount), 0)::DOUBLE / ANY_VALUE(covered_days) cost
 FROM (SELECT DISTINCT rule_code FROM own) r CROSS JOIN years LEFT JOIN own ON own.y = years.y AND own.rule_code IS NOT DISTINCT FROM r.rule_code
 GROUP BY r.rule_code, years.y)
SELECT rule_code, AVG(cost) AS mean_cost, COALESCE(CASE WHEN COUNT(*) > 1 THEN REGR_SLOPE(cost, y) END, 0) AS yearly_change,
 AVG(cost) + COALESCE(CASE WHEN COUNT(*) > 1 THEN REGR_SLOPE(cost, y) END, 0) * (2023 - AVG(y)) AS expected_cost
FROM cost GROUP BY rule_code
