-- Raw activity codes no crosswalk version lists.
SELECT activity_code, count(*) AS row_count, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM claims_raw c
WHERE NOT EXISTS (SELECT 1 FROM crosswalk x WHERE c.activity_code IN (x.code_201802, x.code_202001, x.code_202101, x.code_202202))
GROUP BY ALL
