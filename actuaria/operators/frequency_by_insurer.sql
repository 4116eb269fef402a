-- Eligible rows with a rule per insurer code.
SELECT insurer_code, count(rule_code) AS frequency FROM claims WHERE record_type IN (2, 5) AND regime = 'C' AND insurer_code IN ('EPS002','EPS005','EPS008','EPS010','EPS012','EPS017','EPS018','EPS037') GROUP BY ALL
