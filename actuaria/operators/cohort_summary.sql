-- Detailed summary of eligible rows, any report year.
SELECT make_date(report_year, 1, 1) AS year_start, insurer_code, insurer_name, regime, activity_code, activity_name, activity_desc, rule_code, rule_name, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount, count(rule_code) AS frequency
FROM claims WHERE record_type IN (2, 5) AND regime = 'C' AND insurer_code IN ('EPS002','EPS005','EPS008','EPS010','EPS012','EPS017','EPS018','EPS037') GROUP BY ALL
