SELECT 'insurer_name' AS known_by, insurer_name AS insurer, SUM(amount) AS total_amount, COUNT(rule_code) AS frequency
FROM claims WHERE record_type IN (2, 5) AND regime = 'C'
 AND insurer_code IN ('EPS002','EPS005','EPS008','EPS010','EPS012','EPS017','EPS018','EPS037') GROUP BY insurer_name
UNION ALL
SELECT 'insurer_code', insurer_code, SUM(amount), COUNT(rule_code)
FROM claims WHERE record_type IN (2, 5) AND regime = 'C'
 AND insurer_code IN ('EPS002','EPS005','EPS008','EPS010','EPS012','EPS017','EPS018','EPS037') GROUP BY insurer_code
