-- One row per activity code with its prevailing labels.
WITH p_activity_name AS (
  SELECT activity_code, activity_name FROM (
    SELECT activity_code, activity_name, row_number() OVER (PARTITION BY activity_code ORDER BY count(*) DESC, activity_name) AS k
    FROM claims WHERE activity_code IS NOT NULL AND activity_name IS NOT NULL GROUP BY activity_code, activity_name) WHERE k = 1
),
p_activity_desc AS (
  SELECT activity_code, activity_desc FROM (
    SELECT activity_code, activity_desc, row_number() OVER (PARTITION BY activity_code ORDER BY count(*) DESC, activity_desc) AS k
    FROM claims WHERE activity_code IS NOT NULL AND activity_desc IS NOT NULL GROUP BY activity_code, activity_desc) WHERE k = 1
),
p_activity_type AS (
  SELECT activity_code, activity_type FROM (
    SELECT activity_code, activity_type, row_number() OVER (PARTITION BY activity_code ORDER BY count(*) DESC, activity_type) AS k
    FROM claims WHERE activity_code IS NOT NULL AND activity_type IS NOT NULL GROUP BY activity_code, activity_type) WHERE k = 1
),
p_rule_code AS (
  SELECT activity_code, rule_code FROM (
    SELECT activity_code, rule_code, row_number() OVER (PARTITION BY activity_code ORDER BY count(*) DESC, rule_code) AS k
    FROM claims WHERE activity_code IS NOT NULL AND rule_code IS NOT NULL GROUP BY activity_code, rule_code) WHERE k = 1
),
base AS (SELECT activity_code, count(*) AS services, min(report_year) AS first_year, max(report_year) AS last_year
         FROM claims WHERE activity_code IS NOT NULL GROUP BY ALL)
SELECT b.activity_code, p_activity_name.activity_name, p_activity_desc.activity_desc, p_activity_type.activity_type,
  p_rule_code.rule_code, b.services, b.first_year, b.last_year
FROM base b
LEFT JOIN p_activity_name USING (activity_code) LEFT JOIN p_activity_desc USING (activity_code)
LEFT JOIN p_activity_type USING (activity_code) LEFT JOIN p_rule_code USING (activity_code)
