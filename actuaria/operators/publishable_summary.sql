WITH rows4 AS (
 SELECT report_year, insurer_code, rule_code, activity_code, amount, COALESCE(id_type, '-') || '/' || COALESCE(id_number, '-') person FROM claims
 WHERE report_year BETWEEN 2018 AND 2022 AND record_type IN (2, 5) AND regime = 'C'
 AND insurer_code IN ('EPS002','EPS005','EPS008','EPS010','EPS012','EPS017','EPS018','EPS037')),
cells4 AS (SELECT report_year, insurer_code, rule_code, activity_code, COUNT(DISTINCT person) people, COUNT(*) services, SUM(amount) total FROM rows4 GROUP BY report_year, insurer_code, rule_code, activity_code),
rows3 AS (SELECT r.* FROM rows4 r JOIN cells4 s ON r.report_year IS NOT DISTINCT FROM s.report_year AND r.insurer_code IS NOT DISTINCT FROM s.insurer_code AND r.rule_code IS NOT DISTINCT FROM s.rule_code AND r.activity_code IS NOT DISTINCT FROM s.activity_code WHERE s.people < 5),
cells3 AS (SELECT report_year, insurer_code, rule_code, COUNT(DISTINCT person) people, COUNT(*) services, SUM(amount) total FROM rows3 GROUP BY report_year, insurer_code, rule_code),
rows2 AS (SELECT r.* FROM rows3 r JOIN cells3 s ON r.report_year IS NOT DISTINCT FROM s.report_year AND r.insurer_code IS NOT DISTINCT FROM s.insurer_code AND r.rule_code IS NOT DISTINCT FROM s.rule_code WHERE s.people < 5),
cells2 AS (SELECT report_year, insurer_code, COUNT(DISTINCT person) people, COUNT(*) services, SUM(amount) total FROM rows2 GROUP BY report_year, insurer_code),
rows1 AS (SELECT r.* FROM rows2 r JOIN cells2 s ON r.report_year IS NOT DISTINCT FROM s.report_year AND r.insurer_code IS NOT DISTINCT FROM s.insurer_code WHERE s.people < 5),
cells1 AS (SELECT report_year, COUNT(DISTINCT person) people, COUNT(*) services, SUM(amount) total FROM rows1 GROUP BY report_year)
SELECT 4 AS level, report_year, insurer_code, rule_code, activity_code, people, services, total AS total_amount FROM cells4 WHERE people >= 5
UNION ALL SELECT 3 AS level, report_year, insurer_code, rule_code, NULL::VARCHAR AS activity_code, people, services, total AS total_amount FROM cells3 WHERE people >= 5
UNION ALL SELECT 2 AS level, report_year, insurer_code, NULL::VARCHAR AS rule_code, NULL::VARCHAR AS activity_code, people, services, total AS total_amount FROM cells2 WHERE people >= 5
UNION ALL SELECT 1 AS level, report_year, NULL::VARCHAR AS insurer_code, NULL::VARCHAR AS rule_code, NULL::VARCHAR AS activity_code, people, services, total AS total_amount FROM cells1 WHERE people >= 5
