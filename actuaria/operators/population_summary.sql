-- Detailed summary of every claims row.
SELECT make_date(report_year, 1, 1) AS year_start, insurer_code, insurer_name, regime, activity_code, activity_name, activity_desc, rule_code, rule_name, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount, count(rule_code) AS frequency
FROM claims GROUP BY ALL
