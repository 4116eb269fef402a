-- Lines billed above ten times their activity's lower median.
WITH once AS (SELECT DISTINCT * FROM claims),
pos AS (SELECT activity_code, amount, row_number() OVER (PARTITION BY activity_code ORDER BY amount) AS k,
          count(*) OVER (PARTITION BY activity_code) AS c
        FROM once WHERE activity_code IS NOT NULL AND amount > 0),
med AS (SELECT activity_code, amount AS median_amount FROM pos WHERE c >= 20 AND k = ceil(c / 2))
SELECT o.claim_id, o.activity_code, o.amount, m.median_amount, CAST(o.amount AS DOUBLE) / CAST(m.median_amount AS DOUBLE) AS ratio
FROM once o JOIN med m USING (activity_code) WHERE o.amount > 10 * m.median_amount
