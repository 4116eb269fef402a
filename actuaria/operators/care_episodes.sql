WITH c AS (
 SELECT DISTINCT claim_id, id_type, id_number, service_date, rule_code, amount FROM claims
 WHERE record_type IN (2, 5) AND regime = 'C' AND id_number IS NOT NULL AND service_date IS NOT NULL AND insurer_code IN ('EPS002','EPS005','EPS008','EPS010','EPS012','EPS017','EPS018','EPS037')),
starts AS (
 SELECT *, CASE WHEN service_date - LAG(service_date) OVER (PARTITION BY id_type, id_number ORDER BY service_date) <= 30 THEN 0 ELSE 1 END new FROM c),
e AS (SELECT *, SUM(new) OVER (PARTITION BY id_type, id_number ORDER BY service_date ROWS UNBOUNDED PRECEDING) episode FROM starts),
main AS (
 SELECT id_type, id_number, episode, rule_code FROM e WHERE rule_code IS NOT NULL GROUP BY id_type, id_number, episode, rule_code
 QUALIFY ROW_NUMBER() OVER (PARTITION BY id_type, id_number, episode ORDER BY COALESCE(SUM(amount), 0) DESC, rule_code) = 1)
SELECT id_type, id_number, MIN(service_date) AS start_date, MAX(service_date) AS end_date, COUNT(*) AS services, SUM(amount) AS total_amount, ANY_VALUE(main.rule_code) AS main_rule_code
FROM e LEFT JOIN main USING (id_type, id_number, episode) GROUP BY id_type, id_number, episode
