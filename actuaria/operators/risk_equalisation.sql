WITH m AS (
 SELECT DISTINCT * FROM memberships WHERE cover_year BETWEEN 2018 AND 2022 AND regime = 'C' AND insurer_code IN ('EPS002','EPS005','EPS008','EPS010','EPS012','EPS017','EPS018','EPS037')
 AND id_number IS NOT NULL AND birth_date IS NOT NULL AND sex IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL),
c AS (
 SELECT DISTINCT claim_id, report_year y, id_type, id_number, rule_code, amount FROM claims
 WHERE report_year BETWEEN 2018 AND 2022 AND record_type IN (2, 5) AND regime = 'C' AND insurer_code IN ('EPS002','EPS005','EPS008','EPS010','EPS012','EPS017','EPS018','EPS037')),
covered AS (
 SELECT cover_year y, id_type, id_number, insurer_code, UNNEST(generate_series(GREATEST(start_date, make_date(cover_year, 1, 1)),
 LEAST(end_date, make_date(cover_year, 12, 31)), INTERVAL 1 DAY)) AS day FROM m),
own AS (SELECT y, id_type, id_number, insurer_code, COUNT(DISTINCT day) AS covered_days FROM covered GROUP BY ALL),
person AS (
 SELECT cover_year y, id_type, id_number, ARG_MIN(sex, membership_id) sex,
 LEAST(GREATEST((cover_year - year(ARG_MIN(birth_date, membership_id))) // 10 * 10, 0), 80) age_from
 FROM m GROUP BY cover_year, id_type, id_number),
spent AS (SELECT y, id_type, id_number, SUM(amount) cost FROM c GROUP BY ALL),
each AS (
 SELECT y, sex, age_from, COALESCE(cost, 0)::DOUBLE AS cost, covered_days
 FROM (SELECT y, id_type, id_number, SUM(covered_days) AS covered_days FROM own GROUP BY ALL) JOIN person USING (y, id_type, id_number) LEFT JOIN spent USING (y, id_type, id_number)),
rates AS (SELECT y, sex, age_from, SUM(cost) / SUM(covered_days) rate FROM each GROUP BY ALL),
overall AS (SELECT y, SUM(cost) / SUM(covered_days) overall FROM each GROUP BY y)
SELECT y AS study_year, insurer_code, SUM(own.covered_days)::BIGINT AS covered_days, SUM(own.covered_days * rate) AS expected_amount, SUM(own.covered_days * rate) - SUM(own.covered_days * overall) AS transfer
FROM own JOIN person USING (y, id_type, id_number) JOIN rates USING (y, sex, age_from) JOIN overall USING (y) GROUP BY y, insurer_code
