-- Eligible spend per year, person, activity and rule.
SELECT report_year, id_type, id_number, activity_code, activity_type, activity_desc, activity_name, rule_code, rule_name, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM claims WHERE record_type IN (2, 5) AND regime = 'C' AND insurer_code IN ('EPS002','EPS005','EPS008','EPS010','EPS012','EPS017','EPS018','EPS037') GROUP BY ALL
