-- Share of eligible services and spend carrying a rule.
SELECT report_year, activity_type, count(*) AS rows, count(rule_code) AS ruled_rows, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
  CAST(sum(amount) FILTER (WHERE rule_code IS NOT NULL) AS DECIMAL(28,2)) AS ruled_amount,
  CAST(count(rule_code) AS DOUBLE) / count(*) AS ruled_share
FROM claims WHERE record_type IN (2, 5) AND regime = 'C' AND insurer_code IN ('EPS002','EPS005','EPS008','EPS010','EPS012','EPS017','EPS018','EPS037') GROUP BY ALL
