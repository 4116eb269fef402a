-- Listed claims whose stored rule matches no crosswalk rule of their code.
WITH listings AS (
  SELECT code_201802 AS code, canonical_code, rule_code FROM crosswalk WHERE code_201802 IS NOT NULL
  UNION ALL SELECT code_202001, canonical_code, rule_code FROM crosswalk WHERE code_202001 IS NOT NULL
  UNION ALL SELECT code_202101, canonical_code, rule_code FROM crosswalk WHERE code_202101 IS NOT NULL
  UNION ALL SELECT code_202202, canonical_code, rule_code FROM crosswalk WHERE code_202202 IS NOT NULL
),
cand AS (SELECT code, list_sort(list(DISTINCT rule_code) FILTER (WHERE rule_code IS NOT NULL)) AS rules
         FROM listings GROUP BY code HAVING count(rule_code) > 0)
SELECT c.activity_code, c.rule_code, count(*) AS row_count, any_value(cand.rules) AS crosswalk_rules
FROM claims c JOIN cand ON c.activity_code = cand.code
WHERE c.rule_code IS NULL OR NOT list_contains(cand.rules, c.rule_code)
GROUP BY c.activity_code, c.rule_code
