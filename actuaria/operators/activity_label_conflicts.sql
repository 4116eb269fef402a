-- Activity codes with several names or rules.
SELECT activity_code, count(DISTINCT activity_name) AS name_count, count(DISTINCT rule_code) AS rule_count,
  count(*) FILTER (WHERE rule_code IS NULL) AS unruled_rows
FROM claims WHERE activity_code IS NOT NULL GROUP BY ALL
HAVING count(DISTINCT activity_name) > 1 OR count(DISTINCT rule_code) > 1
   OR (count(DISTINCT rule_code) >= 1 AND count(*) FILTER (WHERE rule_code IS NULL) > 0)
