-- Codes listed under more than one canonical procedure.
WITH listings AS (
  SELECT code_201802 AS code, canonical_code, rule_code FROM crosswalk WHERE code_201802 IS NOT NULL
  UNION ALL SELECT code_202001, canonical_code, rule_code FROM crosswalk WHERE code_202001 IS NOT NULL
  UNION ALL SELECT code_202101, canonical_code, rule_code FROM crosswalk WHERE code_202101 IS NOT NULL
  UNION ALL SELECT code_202202, canonical_code, rule_code FROM crosswalk WHERE code_202202 IS NOT NULL
)
SELECT code, count(DISTINCT canonical_code) AS canonical_count, list_sort(list(DISTINCT canonical_code)) AS canonical_codes
FROM listings GROUP BY code HAVING count(DISTINCT canonical_code) > 1
