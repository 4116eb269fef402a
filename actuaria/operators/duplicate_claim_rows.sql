-- Claim ids loaded more than once.
SELECT claim_id, count(*) AS copies, CAST((count(*) - 1) * any_value(amount) AS DECIMAL(28,2)) AS extra_amount
FROM claims GROUP BY claim_id HAVING count(*) > 1
